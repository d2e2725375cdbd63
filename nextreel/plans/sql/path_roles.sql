-- Role and stem of the rows of raw_paths, once their path is stripped and not blank.
WITH stripped AS (
    SELECT * REPLACE (
        regexp_replace(
            path, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+\z', '', 'g'
        ) AS path
    )
    FROM raw_paths
), labelled AS (
    SELECT *, string_split(path, '/')[-1] AS file_name,
        CASE WHEN NOT ends_with(path, '.py') THEN 'other'
             WHEN starts_with(path, 'tests/') THEN 'test'
             WHEN ends_with(path, '__init__.py') THEN 'other'
             WHEN regexp_matches(path, '^(src|api|pipeline|utils)/') THEN 'source'
             WHEN path = 'application.py' THEN 'source'
             ELSE 'other' END AS role
    FROM stripped
    WHERE path <> ''
)
SELECT * EXCLUDE (file_name),
    CASE WHEN role = 'other' THEN NULL
         WHEN file_name = '.py' THEN file_name
         ELSE left(file_name, -3) END AS stem
FROM labelled
