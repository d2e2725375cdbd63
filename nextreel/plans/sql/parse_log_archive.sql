WITH matched AS (
    SELECT *, regexp_extract(
        line,
        '(?s)^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}[+-](?:[01]\d|2[0-3])[0-5]\d)'
            || ' - (TRACE|DEBUG|INFO|SUCCESS|WARNING|ERROR|CRITICAL) - (.*)',
        ['stamp', 'level', 'rest']
    ) AS parts
    FROM log_archive
), timed AS (
    SELECT *, try_strptime(parts.stamp, '%Y-%m-%dT%H:%M:%S.%f%z') AT TIME ZONE 'UTC' AS ts
    FROM matched
), assigned AS (
    SELECT *,
        max(line_no) FILTER (ts IS NOT NULL) OVER (PARTITION BY file_path ORDER BY line_no)
            AS entry_no
    FROM timed
)
SELECT file_path, entry_no AS line_no, max(ts) AS ts,
    max(parts.level) FILTER (ts IS NOT NULL) AS level,
    string_agg(if(ts IS NULL, line, parts.rest), chr(10) ORDER BY assigned.line_no) AS message,
    count(*) AS n_lines
FROM assigned
WHERE entry_no IS NOT NULL
GROUP BY file_path, entry_no
