-- Projected rows of the job minus files already on its list.
-- Parameters: {workspace_id}, {job_id}.
WITH listed AS (
  SELECT DISTINCT workspace_id, file_id FROM worklist
  WHERE workspace_id = {workspace_id} AND job_id = {job_id}
)
SELECT DISTINCT workspace_id, CAST({job_id} AS INTEGER) AS job_id, file_id, filename, location, 0 AS status
FROM file_catalog f
WHERE workspace_id = {workspace_id} AND file_type IN (1, 3) AND filename IS NOT NULL AND strpos(filename, '.') = 0
  AND NOT EXISTS (SELECT 1 FROM listed l WHERE l.workspace_id = f.workspace_id AND l.file_id = f.file_id)
