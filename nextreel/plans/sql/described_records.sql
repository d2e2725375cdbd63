-- Log records in UTC, with their run, module, severity (INFO is 3) and rendered line.
SELECT record_id, level, message, ts AT TIME ZONE 'UTC' AS ts,
    strftime(run_started AT TIME ZONE 'UTC', 'log_%Y-%m-%d_%H-%M-%S') AS run,
    nullif(name, '') AS module,
    list_position(['TRACE', 'DEBUG', 'INFO', 'SUCCESS', 'WARNING', 'ERROR', 'CRITICAL'], level)
        AS severity,
    strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f+0000')
        || ' - ' || level || ' - ' || coalesce(message, '') AS line
FROM log_records
