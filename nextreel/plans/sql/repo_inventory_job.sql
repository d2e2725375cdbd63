WITH raw_paths AS (
    SELECT repo, path, status, committed_at
    FROM file_changes JOIN repo_commits USING (commit_id)
    WHERE status IN ('A', 'C', 'M', 'R', 'D')
), latest AS (
    SELECT * FROM $path_roles QUALIFY committed_at = max(committed_at) OVER (PARTITION BY repo, path)
), live AS (
    SELECT DISTINCT repo, path, committed_at, role, stem FROM latest WHERE status <> 'D'
)
SELECT s.repo, s.path, s.committed_at AS last_changed_at, count(t.path) AS n_tests
FROM live s LEFT JOIN live t ON t.repo = s.repo AND t.role = 'test' AND contains(t.stem, s.stem)
WHERE s.role = 'source'
GROUP BY ALL
