WITH windowed AS (
    SELECT user_id, item_id, date_trunc('day', ts) - to_days(unnest(range(7))::INT) AS window_start
    FROM $punctual_feedback
), counted AS (
    SELECT window_start, item_id, count(DISTINCT user_id) AS n_users FROM windowed GROUP BY ALL
)
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY n_users DESC, item_id)::INT AS rank,
    item_id, n_users
FROM counted
QUALIFY rank <= 10
