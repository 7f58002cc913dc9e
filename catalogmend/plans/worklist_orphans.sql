SELECT w.workspace_id, w.job_id, w.file_id, w.filename, w.location, w.status
FROM worklist w
WHERE NOT EXISTS (
    SELECT 1 FROM file_catalog f WHERE f.workspace_id = w.workspace_id AND f.file_id = w.file_id
)
