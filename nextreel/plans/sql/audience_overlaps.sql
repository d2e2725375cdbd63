-- Collaborative neighbours according to the table seen.
WITH recent AS (
    SELECT user_id, item_id FROM seen
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, item_id) <= 500
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS n FROM recent
)
SELECT a.item_id, b.item_id AS neighbor_id,
    floor(1e6 * count(*) / sqrt(a.n * b.n) + 5e-1)::BIGINT AS sim
FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.item_id <> b.item_id
GROUP BY a.item_id, b.item_id, a.n, b.n
HAVING sim > 0
QUALIFY row_number() OVER (PARTITION BY a.item_id ORDER BY sim DESC, b.item_id) <= 20
