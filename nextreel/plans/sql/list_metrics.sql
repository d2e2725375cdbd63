-- Mean metrics per contender of the table lists against the table relevant.
WITH hits AS (
    SELECT contender, user_id, rank,
        row_number() OVER (PARTITION BY contender, user_id ORDER BY rank NULLS LAST) AS nth
    FROM relevant LEFT JOIN lists USING (contender, user_id, item_id)
), per_user AS (
    SELECT contender, count(rank) / 10 AS p, count(rank) / count(*) AS r,
        coalesce(sum(nth / rank), 0) / least(count(*), 10) AS ap,
        coalesce(sum(1 / log2(rank + 1)), 0) / sum(1 / log2(nth + 1)) FILTER (nth <= 10) AS ndcg
    FROM hits
    GROUP BY contender, user_id
)
SELECT contender, count(*) AS n_users, avg(p) AS precision_at_10, avg(r) AS recall_at_10,
    avg(ap) AS map_at_10, avg(ndcg) AS ndcg_at_10
FROM per_user
GROUP BY contender
