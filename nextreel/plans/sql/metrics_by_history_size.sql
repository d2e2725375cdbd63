WITH pairs AS (
    SELECT *, count(weight) OVER (PARTITION BY user_id) AS n_train FROM $temporal_split
), seen AS (
    SELECT * FROM pairs WHERE split = 'train'
), relevant AS (
    SELECT user_id, item_id,
        CASE WHEN n_train = 0 THEN 'cold' WHEN n_train <= 4 THEN 'light'
             WHEN n_train <= 19 THEN 'regular' ELSE 'heavy' END AS contender
    FROM pairs
    WHERE split = 'test'
), lists AS (
    SELECT * FROM $hybrid_lists JOIN relevant USING (user_id, item_id)
)
SELECT contender AS segment, * EXCLUDE (contender) FROM $list_metrics
