WITH RECURSIVE placed AS (
    SELECT item_id, item_id AS start_id, 0 AS depth
    FROM titles
    WHERE prequel_id IS NULL OR prequel_id NOT IN (SELECT item_id FROM titles)
    UNION ALL
    SELECT t.item_id, start_id, depth + 1 FROM placed p JOIN titles t ON t.prequel_id = p.item_id
)
SELECT item_id, start_id, depth,
    nullif(count(start_id) OVER (PARTITION BY start_id), 0) AS n_titles,
    start_id IS NULL AS circular
FROM titles LEFT JOIN placed USING (item_id)
