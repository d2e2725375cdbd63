SELECT user_id, item_id, if(min(ts) < '2025-11-01', 'train', 'test') AS split,
    sum(weight) FILTER (ts < '2025-11-01') AS weight,
    max(ts) FILTER (ts < '2025-11-01') AS ts
FROM $valid_feedback
WHERE ts IS NOT NULL
GROUP BY user_id, item_id
