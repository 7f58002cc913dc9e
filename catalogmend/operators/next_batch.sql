-- The job's n pending files with the lowest file ids.
-- Parameters: {workspace_id}, {job_id}, {batch_size}.
WITH job AS (SELECT * FROM worklist WHERE workspace_id = {workspace_id} AND job_id = {job_id}),
pending AS (SELECT DISTINCT workspace_id, job_id, file_id, filename, location FROM job WHERE status = 0)
SELECT * FROM pending ORDER BY file_id LIMIT {batch_size}
