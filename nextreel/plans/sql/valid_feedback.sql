SELECT user_id, item_id, weight, ts AT TIME ZONE 'UTC' AS ts,
    received_at AT TIME ZONE 'UTC' AS received_at
FROM feedback
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(weight) AND weight > 0
