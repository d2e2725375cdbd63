-- The 200 titles with the most users in the table seen.
SELECT item_id, count(*) AS n_users,
    row_number() OVER (ORDER BY count(*) DESC, item_id)::INT AS rank
FROM seen
GROUP BY item_id
QUALIFY rank <= 200
