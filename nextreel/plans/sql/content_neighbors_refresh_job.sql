WITH earlier AS MATERIALIZED $content_neighbors, later AS MATERIALIZED (
    WITH catalogue AS $catalogue_merge_job SELECT * FROM $tag_overlaps
)
SELECT item_id, neighbor_id, later.sim, earlier.sim AS previous_sim
FROM later LEFT JOIN earlier USING (item_id, neighbor_id)
