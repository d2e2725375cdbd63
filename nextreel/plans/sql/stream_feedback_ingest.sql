SELECT event_id, line_id, user_id, item_id, ts, weight,
    count(*) OVER (PARTITION BY event_id) AS n_deliveries
FROM $checked_inbox
WHERE flaw IS NULL
QUALIFY line_id = min(line_id) OVER (PARTITION BY event_id)
