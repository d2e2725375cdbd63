WITH signals AS (
    SELECT *, if(ts IS NULL, 0, count(DISTINCT item_id) OVER (PARTITION BY user_id, ts::DATE)) AS n
    FROM $valid_feedback
)
SELECT user_id, count(DISTINCT item_id) AS n_titles, count(DISTINCT ts::DATE) AS n_days,
    max(n) AS busiest_day_titles, if(2 * max(n) >= n_titles, 'importer', 'crawler') AS kind
FROM signals
GROUP BY user_id
HAVING n_titles > 500
