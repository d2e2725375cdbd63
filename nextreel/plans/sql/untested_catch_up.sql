WITH waiting AS (
    SELECT * FROM $untested_changes JOIN repo_commits USING (commit_id)
), tests AS (
    SELECT * FROM $classified_changes JOIN repo_commits USING (commit_id) WHERE role = 'test'
)
SELECT s.commit_id, s.path, s.repo, t.commit_id AS catch_up_commit,
    (epoch_us(t.committed_at) - epoch_us(s.committed_at)) // 1000000 AS delay_seconds
FROM waiting s
LEFT JOIN tests t
    ON t.repo = s.repo AND t.committed_at > s.committed_at AND contains(t.stem, s.stem)
QUALIFY row_number() OVER (
    PARTITION BY s.commit_id, s.path ORDER BY t.committed_at, t.commit_id
) = 1
