WITH carried AS (
    SELECT user_id, item_id, unnest(list_distinct(tags)) AS tag
    FROM $interactions JOIN titles USING (item_id)
), totals AS (
    SELECT user_id, count(DISTINCT item_id) AS total FROM carried GROUP BY user_id
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, tag)::INT AS rank,
    tag, count(*) AS n_titles, count(*) / total AS share
FROM carried JOIN totals USING (user_id)
GROUP BY user_id, tag, total
QUALIFY rank <= 10
