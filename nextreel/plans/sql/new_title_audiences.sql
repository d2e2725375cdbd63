WITH seen AS $interactions, scored AS (
    SELECT n.item_id, user_id, sum(sim)::BIGINT AS score
    FROM $content_neighbors n
    JOIN titles t ON t.item_id = n.item_id AND released_on >= '2025-12-01'
    JOIN seen ON seen.item_id = n.neighbor_id
    JOIN viewers USING (user_id)
    GROUP BY n.item_id, user_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, user_id)::INT AS rank,
    user_id, score
FROM scored ANTI JOIN seen USING (user_id, item_id)
QUALIFY rank <= 100
