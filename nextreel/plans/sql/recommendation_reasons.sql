WITH links AS (
    SELECT 'collaborative' AS side, * FROM $collaborative_neighbors
    UNION ALL
    SELECT 'content', * FROM $content_neighbors
)
SELECT r.user_id, r.item_id, r.rank,
    first(l.item_id ORDER BY sim DESC, l.item_id) FILTER (side = 'collaborative')
        AS collaborative_reason,
    first(l.item_id ORDER BY sim DESC, l.item_id) FILTER (side = 'content') AS content_reason,
    count(DISTINCT l.item_id) AS n_contributors
FROM $hybrid_recommend_job r
JOIN $interactions w ON w.user_id = r.user_id
JOIN links l ON l.item_id = w.item_id AND l.neighbor_id = r.item_id
WHERE r.source = 'hybrid'
GROUP BY r.user_id, r.item_id, r.rank
