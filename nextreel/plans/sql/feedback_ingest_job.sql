SELECT line_id, coalesce(flaw, if(e.event_id IS NULL, 'duplicate', 'accepted')) AS outcome,
    e.event_id, e.user_id, e.item_id, e.ts, e.weight
FROM $checked_inbox i LEFT JOIN $stream_feedback_ingest e USING (line_id)
