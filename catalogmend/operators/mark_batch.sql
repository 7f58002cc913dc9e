-- The job's rows with its next batch's pending rows at status 1.
-- Parameters: {workspace_id}, {job_id}, {batch_size}.
WITH job AS (SELECT * FROM worklist WHERE workspace_id = {workspace_id} AND job_id = {job_id}),
pending AS (SELECT DISTINCT workspace_id, job_id, file_id FROM job WHERE status = 0),
batch AS (SELECT * FROM pending ORDER BY file_id LIMIT {batch_size})
SELECT j.workspace_id, j.job_id, j.file_id, j.filename, j.location,
       CASE WHEN j.status = 0 AND b.file_id IS NOT NULL THEN 1 ELSE j.status END AS status
FROM job j LEFT JOIN batch b USING (workspace_id, job_id, file_id)
