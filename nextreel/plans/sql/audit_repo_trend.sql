WITH labelled AS (
    SELECT c.repo, verdict,
        unnest([strftime(committed_at AT TIME ZONE 'UTC', '%Y-%m'), 'all']) AS month
    FROM repo_commits c JOIN $history_audit_job USING (commit_id)
)
SELECT repo, month, count(*) AS n_commits,
    count(*) FILTER (verdict = 'passed') AS n_passed,
    count(*) FILTER (verdict = 'rejected') AS n_rejected,
    n_rejected / nullif(n_passed + n_rejected, 0) AS rejection_rate
FROM labelled
GROUP BY repo, month
