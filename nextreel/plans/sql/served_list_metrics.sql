-- Each shown list takes the place of a user. Variants are wrapped so that null joins to null.
WITH shown AS (
    SELECT *, [variant] AS contender,
        dense_rank() OVER (ORDER BY request_id, user_id, shown_at, variant) AS list_no
    FROM $signed_in_impressions
    WHERE slot BETWEEN 1 AND 10
), lists AS (
    SELECT contender, list_no AS user_id, item_id, min(slot) AS rank FROM shown GROUP BY 1, 2, 3
), relevant AS (
    SELECT DISTINCT contender, list_no AS user_id, f.item_id
    FROM shown JOIN $valid_feedback f
        ON f.user_id = shown.user_id AND ts >= shown_at AND ts < shown_at + INTERVAL 7 DAY
)
SELECT contender[1] AS variant, n_users AS n_lists, * EXCLUDE (contender, n_users)
FROM $list_metrics
