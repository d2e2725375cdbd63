WITH ids AS (
    SELECT commit_id FROM repo_commits UNION SELECT commit_id FROM file_changes
), counted AS (
    SELECT commit_id, repo, count(c.path) AS n_paths,
        count(*) FILTER (role = 'source') AS n_sources,
        count(*) FILTER (role = 'test') AS n_tests,
        count(u.stem) AS n_untested
    FROM ids
    LEFT JOIN repo_commits USING (commit_id)
    LEFT JOIN $classified_changes c USING (commit_id)
    LEFT JOIN $untested_changes u USING (commit_id, path)
    GROUP BY commit_id, repo
)
SELECT commit_id, repo, n_sources, n_tests, n_untested,
    CASE WHEN n_paths = 0 THEN 'no_changes' WHEN n_sources = 0 THEN 'no_source'
         WHEN n_untested > 0 THEN 'rejected' ELSE 'passed' END AS verdict,
    (n_untested > 0)::INT AS exit_code
FROM counted
