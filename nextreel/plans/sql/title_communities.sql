WITH RECURSIVE strong AS (
    SELECT * FROM $collaborative_neighbors WHERE sim >= 200000
), mutual AS MATERIALIZED (
    SELECT item_id, neighbor_id FROM strong INTERSECT SELECT neighbor_id, item_id FROM strong
), reached AS (
    SELECT item_id, item_id AS origin FROM $interactions
    UNION
    SELECT neighbor_id, origin FROM reached JOIN mutual USING (item_id) WHERE origin < neighbor_id
)
SELECT item_id, min(origin) AS community_id, count(*) OVER (PARTITION BY min(origin)) AS n_titles
FROM reached
GROUP BY item_id
