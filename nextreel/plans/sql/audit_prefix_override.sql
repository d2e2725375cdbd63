WITH changed AS $classified_changes, overlooked AS (
    SELECT commit_id,
        coalesce(nullif(left(string_split(path, '/')[-1], -3), ''), '.py') AS stem
    FROM changed
    WHERE regexp_matches(path, '^(pipelines|utilities)/')
        AND ends_with(path, '.py') AND NOT ends_with(path, '__init__.py')
), checked AS (
    SELECT commit_id, bool_and(EXISTS (
        SELECT 1 FROM changed t
        WHERE t.commit_id = s.commit_id AND t.role = 'test' AND contains(t.stem, s.stem)
    )) AS all_tested
    FROM overlooked s
    GROUP BY commit_id
)
SELECT commit_id, verdict AS default_verdict,
    if(all_tested AND verdict <> 'rejected', 'passed', 'rejected') AS wider_verdict
FROM checked JOIN $history_audit_job USING (commit_id)
WHERE default_verdict <> wider_verdict
