-- Dotless image files of the workspace as pending rows of the job.
-- Parameters: {workspace_id}, {job_id}.
SELECT DISTINCT workspace_id, CAST({job_id} AS INTEGER) AS job_id, file_id, filename, location, 0 AS status
FROM file_catalog
WHERE workspace_id = {workspace_id} AND file_type IN (1, 3) AND filename IS NOT NULL AND strpos(filename, '.') = 0
