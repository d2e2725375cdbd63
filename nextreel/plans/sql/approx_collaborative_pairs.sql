WITH sized AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS n FROM $interactions)
SELECT a.item_id, b.item_id AS other_id, count(*) AS n_shared,
    floor(1e6 * count(*) / sqrt(a.n * b.n) + 5e-1)::BIGINT AS sim
FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.n, b.n
HAVING n_shared >= 3 AND sim >= 200000
