-- Both sides' scores for unseen titles according to the table seen.
WITH links AS (
    SELECT 'collaborative' AS side, * FROM $audience_overlaps
    UNION ALL
    SELECT 'content', * FROM $content_neighbors
), summed AS (
    SELECT side, user_id, neighbor_id AS item_id, sum(sim)::BIGINT AS score
    FROM seen JOIN links USING (item_id)
    GROUP BY side, user_id, neighbor_id
)
SELECT * FROM summed ANTI JOIN seen USING (user_id, item_id)
