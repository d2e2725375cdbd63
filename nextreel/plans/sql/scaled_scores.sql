-- Both sides' scores on one scale, and their even mix, according to the table seen.
WITH parts AS (
    SELECT *, score / max(score) OVER (PARTITION BY side, user_id) AS part FROM $side_scores
)
SELECT user_id, item_id,
    max(if(side = 'collaborative', part, 0)) AS collaborative_part,
    max(if(side = 'content', part, 0)) AS content_part,
    5e-1 * collaborative_part + 5e-1 * content_part AS score
FROM parts
GROUP BY user_id, item_id
