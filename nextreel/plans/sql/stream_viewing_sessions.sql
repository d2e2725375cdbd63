WITH ordered AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE AS after_gap
    FROM $punctual_feedback
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY user_id ORDER BY ts) AS sitting
    FROM ordered
)
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_rows,
    count(DISTINCT item_id) AS n_titles, sum(weight) AS weight
FROM numbered
GROUP BY user_id, sitting
