WITH steps AS (
    SELECT item_id, lead(item_id) OVER (PARTITION BY user_id ORDER BY min(ts), item_id) AS next_id
    FROM $valid_feedback
    WHERE ts IS NOT NULL
    GROUP BY user_id, item_id
)
SELECT item_id,
    row_number() OVER (PARTITION BY item_id ORDER BY count(*) DESC, next_id)::INT AS rank,
    next_id, count(*) AS n_users, count(*) / sum(count(*)) OVER (PARTITION BY item_id) AS share
FROM steps
WHERE next_id IS NOT NULL
GROUP BY item_id, next_id
QUALIFY rank <= 10
