-- For every viewer, the titles of the popularity chart that are not theirs in the table seen.
WITH chart AS (
    SELECT list({'item_id': item_id, 'place': rank}) AS entries FROM $popularity_chart
), offered AS (
    SELECT user_id, unnest((SELECT entries FROM chart), recursive := true) FROM viewers
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY place)::INT AS rank, item_id
FROM offered ANTI JOIN seen USING (user_id, item_id)
