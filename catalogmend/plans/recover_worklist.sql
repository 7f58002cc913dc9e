-- The interrupted job's list after recovery: one row per file, staged and applied rows dropped, stranded rows pending.
-- Parameters: {workspace_id}, {job_id}.
WITH job AS (SELECT * FROM worklist WHERE workspace_id = {workspace_id} AND job_id = {job_id}),
best AS (
  SELECT workspace_id, job_id, file_id, max(status) AS status FROM job GROUP BY 1, 2, 3
), chosen AS (
  SELECT workspace_id, job_id, file_id, status, max(filename) AS filename, max(location) AS location
  FROM job JOIN best USING (workspace_id, job_id, file_id, status) GROUP BY 1, 2, 3, 4
)
SELECT workspace_id, job_id, file_id, filename, location, CASE WHEN status = 1 THEN 0 ELSE status END AS status
FROM chosen WHERE status NOT IN (3, 4)
