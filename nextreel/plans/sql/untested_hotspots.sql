WITH per_file AS (
    SELECT repo, path, count(*) AS n_changes, count(u.stem) AS n_untested,
        count(DISTINCT author) FILTER (u.stem IS NOT NULL) AS n_authors,
        max(committed_at AT TIME ZONE 'UTC') FILTER (u.stem IS NOT NULL) AS last_untested_at
    FROM $classified_changes c
    JOIN repo_commits USING (commit_id)
    LEFT JOIN $untested_changes u USING (commit_id, path)
    GROUP BY repo, path
)
SELECT repo, row_number() OVER (PARTITION BY repo ORDER BY n_untested DESC, path)::INT AS rank,
    path, n_changes, n_untested, n_authors, last_untested_at
FROM per_file
WHERE n_untested > 0
QUALIFY rank <= 10
