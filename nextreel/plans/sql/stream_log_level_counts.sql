SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, module, level, count(*) AS n_records
FROM $described_records
WHERE severity >= 3
GROUP BY ALL
