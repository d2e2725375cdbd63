WITH reviews AS (
    SELECT repo, review_id, count(*) AS n_commits,
        count(*) FILTER (commit_id IN (SELECT commit_id FROM $untested_changes))
            AS n_rejected_commits
    FROM repo_commits
    WHERE review_id IS NOT NULL
    GROUP BY repo, review_id
), pooled AS (
    SELECT DISTINCT repo, review_id, path, role, stem
    FROM $classified_changes JOIN repo_commits USING (commit_id)
), counted AS (
    SELECT repo, review_id, count(*) FILTER (role = 'source') AS n_sources,
        count(*) FILTER (role = 'source' AND NOT EXISTS (
            SELECT 1 FROM pooled t
            WHERE t.repo = s.repo AND t.review_id = s.review_id
                AND t.role = 'test' AND contains(t.stem, s.stem)
        )) AS n_lacking
    FROM pooled s
    GROUP BY repo, review_id
)
SELECT repo, review_id, n_commits, n_rejected_commits, coalesce(n_lacking, 0) AS n_untested,
    CASE WHEN n_sources IS NULL THEN 'no_changes' WHEN n_sources = 0 THEN 'no_source'
         WHEN n_lacking > 0 THEN 'rejected' ELSE 'passed' END AS verdict
FROM reviews LEFT JOIN counted USING (repo, review_id)
