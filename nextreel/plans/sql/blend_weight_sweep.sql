WITH pairs AS $temporal_split, seen AS (
    SELECT * FROM pairs WHERE split = 'train'
), weights AS (
    SELECT unnest([0, 25, 50, 75, 100]) AS alpha_percent
), relevant AS (
    SELECT unnest((SELECT list(alpha_percent) FROM weights)) AS contender, user_id, item_id
    FROM pairs
    WHERE split = 'test'
), lists AS (
    SELECT alpha_percent AS contender, user_id, rank, item_id FROM $weighted_lists
)
SELECT alpha_percent, coalesce(n_users, 0) AS n_users, m.* EXCLUDE (contender, n_users),
    row_number() OVER (ORDER BY round(ndcg_at_10, 9) DESC, alpha_percent) = 1 AS chosen
FROM weights LEFT JOIN $list_metrics m ON contender = alpha_percent
