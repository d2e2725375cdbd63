WITH counted AS (
    SELECT level,
        regexp_replace(
            regexp_split_to_array(coalesce(message, ''), '[\r\n]')[1], '[0-9]+', '#', 'g'
        ) AS pattern,
        count(*) AS n_records, count(DISTINCT run) AS n_runs,
        min(ts) AS first_ts, max(ts) AS last_ts
    FROM $described_records
    WHERE level IN ('WARNING', 'ERROR', 'CRITICAL')
    GROUP BY ALL
)
SELECT level, row_number() OVER (PARTITION BY level ORDER BY n_records DESC, pattern)::INT AS rank,
    pattern, n_records, n_runs, first_ts, last_ts
FROM counted
QUALIFY rank <= 20
