WITH seen AS $interactions, newcomers AS (
    SELECT user_id, unnest(liked_tags) AS tag FROM viewers ANTI JOIN seen USING (user_id)
), tagged AS (
    SELECT item_id, unnest(tags) AS tag,
        (SELECT count(*) FROM seen WHERE seen.item_id = titles.item_id) AS n_users
    FROM titles
)
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY n_users DESC, item_id)::INT AS rank,
    item_id, n_users
FROM newcomers JOIN tagged USING (tag)
GROUP BY user_id, item_id, n_users
QUALIFY rank <= 10
