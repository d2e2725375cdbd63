WITH changed AS $classified_changes
SELECT s.commit_id, s.path, list(t.path ORDER BY t.path) AS test_paths
FROM changed s JOIN changed t ON t.commit_id = s.commit_id AND contains(t.stem, s.stem)
WHERE s.role = 'source' AND t.role = 'test'
GROUP BY s.commit_id, s.path
HAVING NOT bool_or(regexp_matches(t.stem, '(^|_)' || regexp_escape(s.stem) || '(_|\z)'))
