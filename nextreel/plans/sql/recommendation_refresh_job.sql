WITH seen AS (
    SELECT user_id, item_id, max(ts) AS ts
    FROM $valid_feedback WHERE received_at < '2025-12-25' GROUP BY ALL
), active AS (
    SELECT DISTINCT user_id
    FROM $valid_feedback JOIN viewers USING (user_id) WHERE received_at >= '2025-12-25'
), history AS (
    SELECT * FROM $interactions SEMI JOIN active USING (user_id)
), links AS (
    SELECT 'collaborative' AS side, * FROM $audience_overlaps
    UNION ALL
    SELECT 'content', * FROM $content_neighbors
), summed AS (
    SELECT side, user_id, neighbor_id AS item_id, sum(sim)::BIGINT AS total
    FROM history JOIN links USING (item_id)
    GROUP BY side, user_id, neighbor_id
), evidence AS (
    SELECT user_id, item_id, total / max(total) OVER (PARTITION BY side, user_id) AS part
    FROM summed ANTI JOIN history USING (user_id, item_id)
    UNION ALL BY NAME
    SELECT user_id, item_id, rank AS place
    FROM $unseen_chart SEMI JOIN active USING (user_id) ANTI JOIN history USING (user_id, item_id)
), mixed AS (
    SELECT user_id, item_id, sum(5e-1 * part) AS score, min(place) AS place
    FROM evidence
    GROUP BY user_id, item_id
)
SELECT user_id,
    row_number() OVER (
        PARTITION BY user_id ORDER BY score DESC NULLS LAST, if(score IS NULL, place, item_id)
    )::INT AS rank,
    item_id, score, if(score IS NULL, 'popular', 'hybrid') AS source, true AS refreshed
FROM mixed
QUALIFY rank <= 10
UNION ALL
SELECT *, false FROM $hybrid_lists ANTI JOIN active USING (user_id)
