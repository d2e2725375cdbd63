WITH seen AS $interactions, anchors AS (
    SELECT user_id, first(item_id ORDER BY ts DESC, item_id) AS anchor_id
    FROM seen
    WHERE ts IS NOT NULL
    GROUP BY user_id
), candidates AS (
    SELECT user_id, anchor_id, neighbor_id AS item_id, sim
    FROM anchors JOIN $content_neighbors n ON n.item_id = anchor_id
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY sim DESC, item_id)::INT AS rank,
    anchor_id, item_id, sim
FROM candidates ANTI JOIN seen USING (user_id, item_id)
QUALIFY rank <= 5
