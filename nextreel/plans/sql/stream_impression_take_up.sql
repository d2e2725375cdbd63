SELECT request_id, slot, i.user_id, i.item_id, min(ts) AS taken_at
FROM $signed_in_impressions i
LEFT JOIN $punctual_feedback f
    ON f.user_id = i.user_id AND f.item_id = i.item_id
        AND ts >= shown_at AND ts < shown_at + INTERVAL 24 HOUR
GROUP BY ALL
