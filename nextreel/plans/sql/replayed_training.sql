-- Both models' metrics for the one cutoff in the table training.
WITH dated AS (
    SELECT *, (SELECT cutoff FROM training) AS cutoff FROM $valid_feedback
), seen AS (
    SELECT user_id, item_id, max(ts) AS ts
    FROM dated WHERE dated.ts < cutoff AND received_at < cutoff GROUP BY ALL
), held_out AS (
    SELECT user_id, item_id FROM dated WHERE date_trunc('month', ts) = cutoff
    EXCEPT
    SELECT user_id, item_id FROM seen
)
SELECT (SELECT cutoff FROM training) AS cutoff, * FROM $model_metrics
