SELECT user_id, item_id, sum(weight) AS weight, max(ts) AS ts,
    date_trunc('month', max(received_at))::DATE AS last_load
FROM $valid_feedback
GROUP BY user_id, item_id
