(WITH training AS (SELECT DATE '2025-10-01' AS cutoff) SELECT * FROM $replayed_training)
UNION ALL
(WITH training AS (SELECT DATE '2025-11-01' AS cutoff) SELECT * FROM $replayed_training)
UNION ALL
(WITH training AS (SELECT DATE '2025-12-01' AS cutoff) SELECT * FROM $replayed_training)
