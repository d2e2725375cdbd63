WITH changed AS $classified_changes
SELECT commit_id, path, stem
FROM changed s
WHERE role = 'source' AND NOT EXISTS (
    SELECT 1 FROM changed t
    WHERE t.commit_id = s.commit_id AND t.role = 'test' AND contains(t.stem, s.stem)
)
