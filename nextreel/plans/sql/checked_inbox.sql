-- Inbox lines with their parsed fields, and the first check that they fail as flaw.
WITH objects AS (
    SELECT line_id,
        CASE WHEN json_valid(payload) THEN
            CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END
        END AS j
    FROM feedback_inbox
), parsed AS (
    SELECT line_id, j IS NULL AS malformed,
        if(json_type(j, 'event_id') = 'VARCHAR', nullif(j ->> 'event_id', ''), NULL) AS event_id,
        if(json_type(j, 'user_id') LIKE '%BIGINT', try_cast(j ->> 'user_id' AS BIGINT), NULL)
            AS user_id,
        if(json_type(j, 'item_id') LIKE '%BIGINT', try_cast(j ->> 'item_id' AS BIGINT), NULL)
            AS item_id,
        if(
            regexp_full_match(
                j ->> 'ts',
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?'
                    || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)'
            ),
            try_cast(j ->> 'ts' AS TIMESTAMPTZ) AT TIME ZONE 'UTC',
            NULL
        ) AS ts,
        if(json_type(j, 'weight') <> 'VARCHAR', try_cast(j ->> 'weight' AS DOUBLE), NULL) AS weight
    FROM objects
)
SELECT * EXCLUDE (malformed),
    CASE WHEN malformed THEN 'malformed'
         WHEN event_id IS NULL OR user_id IS NULL OR item_id IS NULL THEN 'bad_id'
         WHEN ts IS NULL THEN 'bad_time'
         WHEN weight IS NULL OR weight <= 0 OR NOT isfinite(weight) THEN 'bad_weight' END AS flaw
FROM parsed
