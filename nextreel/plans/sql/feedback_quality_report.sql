SELECT (received_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n_rows,
    count(*) FILTER (f.user_id IS NULL OR f.item_id IS NULL) AS n_missing_id,
    count(*) FILTER (weight IS NULL OR NOT isfinite(weight) OR weight <= 0) AS n_bad_weight,
    count(*) FILTER (ts IS NULL) AS n_missing_time,
    count(f.user_id) - count(v.user_id) AS n_unknown_user,
    count(f.item_id) - count(t.item_id) AS n_unknown_title,
    count(*) FILTER (received_at > ts + INTERVAL 24 HOUR) AS n_late,
    count(*) FILTER (ts > received_at) AS n_future,
    count(*) - count(DISTINCT (f.user_id, f.item_id, ts, weight, received_at)) AS n_repeats
FROM feedback f
LEFT JOIN viewers v ON v.user_id = f.user_id
LEFT JOIN titles t ON t.item_id = f.item_id
GROUP BY day
