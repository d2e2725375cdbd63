WITH raw_paths AS (SELECT commit_id, path FROM file_changes WHERE status IN ('A', 'C', 'M', 'R'))
SELECT DISTINCT commit_id, path, role, stem FROM $path_roles
