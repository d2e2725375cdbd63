WITH daily AS (
    SELECT module, ts::DATE AS day, count(*) AS n_records,
        count(*) FILTER (level IN ('ERROR', 'CRITICAL')) AS n_errors
    FROM $described_records
    WHERE severity >= 3
    GROUP BY ALL
)
SELECT *, n_errors / n_records AS error_rate,
    (
        SELECT sum(b.n_errors) / sum(b.n_records) FROM daily b
        WHERE b.module IS NOT DISTINCT FROM d.module AND d.day - b.day BETWEEN 1 AND 7
    ) AS previous_rate
FROM daily d
