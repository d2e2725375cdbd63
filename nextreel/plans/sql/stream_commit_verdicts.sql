SELECT commit_id, n_untested, verdict
FROM $history_audit_job
WHERE commit_id IN (SELECT commit_id FROM file_changes)
