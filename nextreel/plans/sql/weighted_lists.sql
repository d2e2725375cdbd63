-- Hybrid lists from the table seen, for each alpha_percent in the table weights.
WITH candidates AS (
    SELECT user_id, item_id, collaborative_part, content_part, rank AS place,
        unnest((SELECT list(alpha_percent) FROM weights)) AS alpha_percent
    FROM $scaled_scores s FULL JOIN $unseen_chart c USING (user_id, item_id)
    WHERE user_id IN (SELECT user_id FROM viewers)
), mixed AS (
    SELECT *, alpha_percent / 100 AS alpha,
        alpha * collaborative_part + (1 - alpha) * content_part AS score
    FROM candidates
)
SELECT alpha_percent, user_id,
    row_number() OVER (
        PARTITION BY alpha_percent, user_id
        ORDER BY score DESC NULLS LAST, if(score IS NULL, place, item_id)
    )::INT AS rank,
    item_id, score, if(score IS NULL, 'popular', 'hybrid') AS source
FROM mixed
QUALIFY rank <= 10
