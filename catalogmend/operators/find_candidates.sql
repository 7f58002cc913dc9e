-- New candidates of the job, as pending work-list rows.
-- Parameters: {workspace_id}, {job_id}, {search_predicate}; {search_predicate} is the saved search's predicate in this dialect.
WITH scope AS (
  SELECT DISTINCT workspace_id, document_id FROM case_documents
  WHERE workspace_id = {workspace_id} AND ({search_predicate})
),
listed AS (
  SELECT DISTINCT workspace_id, file_id FROM worklist
  WHERE workspace_id = {workspace_id} AND job_id = {job_id}
),
candidate AS (
  SELECT DISTINCT f.workspace_id, f.file_id, f.filename, f.location
  FROM file_catalog f
  JOIN scope s ON s.workspace_id = f.workspace_id AND s.document_id = f.document_id
  WHERE f.workspace_id = {workspace_id} AND f.file_type IN (1, 3)
    AND f.filename IS NOT NULL AND strpos(f.filename, '.') = 0
    AND NOT EXISTS (SELECT 1 FROM listed l WHERE l.workspace_id = f.workspace_id AND l.file_id = f.file_id)
)
SELECT workspace_id, CAST({job_id} AS INTEGER) AS job_id, file_id, filename, location, 0 AS status FROM candidate
