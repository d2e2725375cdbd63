WITH errors AS (
    SELECT run, ts, level,
        ts - lag(ts) OVER (PARTITION BY run ORDER BY ts) > INTERVAL 60 SECOND AS after_gap
    FROM $described_records
    WHERE level IN ('ERROR', 'CRITICAL')
), grouped AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY run ORDER BY ts) AS burst FROM errors
)
SELECT run, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_records,
    count(*) FILTER (level = 'CRITICAL') AS n_critical
FROM grouped
GROUP BY run, burst
HAVING count(*) >= 5
