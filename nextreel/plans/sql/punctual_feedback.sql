SELECT *
FROM $valid_feedback
WHERE ts BETWEEN received_at - INTERVAL 24 HOUR AND received_at + INTERVAL 24 HOUR
