-- Both models' metrics when trained on the table seen and scored on the table held_out.
WITH models AS (
    SELECT unnest(['hybrid', 'popular']) AS model
), relevant AS (
    SELECT unnest(['hybrid', 'popular']) AS contender, user_id, item_id FROM held_out
), lists AS $model_lists
SELECT model, coalesce(n_users, 0) AS n_users, m.* EXCLUDE (contender, n_users)
FROM models LEFT JOIN $list_metrics m ON contender = model
