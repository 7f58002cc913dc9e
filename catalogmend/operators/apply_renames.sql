-- Whole catalog, one row per key, with the job's staged names applied.
-- Parameters: {workspace_id}, {job_id}.
WITH job AS (SELECT * FROM worklist WHERE workspace_id = {workspace_id} AND job_id = {job_id}),
staged AS (SELECT workspace_id, file_id, max(filename) AS new_filename FROM job WHERE status = 3 GROUP BY 1, 2),
catalog AS (SELECT DISTINCT workspace_id, file_id, document_id, file_type, filename, location, file_size, created_on FROM file_catalog)
SELECT c.workspace_id, c.file_id, c.document_id, c.file_type, coalesce(s.new_filename, c.filename) AS filename,
       c.location, c.file_size, c.created_on
FROM catalog c LEFT JOIN staged s USING (workspace_id, file_id)
