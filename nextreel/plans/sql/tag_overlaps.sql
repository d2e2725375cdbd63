-- Content neighbours according to the table catalogue.
WITH held AS (
    SELECT item_id, block, len(list_distinct(tags)) AS n, unnest(list_distinct(tags)) AS tag
    FROM catalogue
)
SELECT a.item_id, b.item_id AS neighbor_id,
    floor(1e6 * count(*) / (a.n + b.n - count(*)) + 5e-1)::BIGINT AS sim
FROM held a JOIN held b ON a.block = b.block AND a.tag = b.tag AND a.item_id <> b.item_id
GROUP BY a.item_id, b.item_id, a.n, b.n
HAVING sim > 0
QUALIFY row_number() OVER (PARTITION BY a.item_id ORDER BY sim DESC, b.item_id) <= 20
