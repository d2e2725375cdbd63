WITH monthly AS (
    SELECT date_trunc('month', ts)::DATE AS month, item_id, count(DISTINCT user_id) AS n
    FROM $valid_feedback
    WHERE ts IS NOT NULL
    GROUP BY ALL
), shares AS (
    SELECT *, n / sum(n) OVER (PARTITION BY month) AS share FROM monthly
), shares_before AS (
    SELECT (month + INTERVAL 1 MONTH)::DATE AS month, item_id, share AS was FROM shares
)
SELECT month, sum(n)::BIGINT AS n_pairs,
    if(count(was) > 0, sum(abs(coalesce(share, 0) - coalesce(was, 0))) / 2, NULL) AS distance,
    if(count(was) > 0, sum(if(was IS NULL, share, 0)), NULL) AS new_share
FROM shares FULL JOIN shares_before USING (month, item_id)
GROUP BY month
HAVING sum(n) > 0
