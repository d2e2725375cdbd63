SELECT user_id, list(item_id ORDER BY ts DESC, item_id)[:20] AS item_ids, max(ts) AS last_ts
FROM $interactions
WHERE ts IS NOT NULL
GROUP BY user_id
