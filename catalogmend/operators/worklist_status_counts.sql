-- Files per job and highest status, with raw rows at that status.
WITH best AS (
  SELECT workspace_id, job_id, file_id, max(status) AS status FROM worklist GROUP BY 1, 2, 3
), files AS (
  SELECT workspace_id, job_id, status, count(*) AS files FROM best GROUP BY 1, 2, 3
), rows AS (
  SELECT workspace_id, job_id, status, count(*) AS rows FROM worklist GROUP BY 1, 2, 3
)
SELECT f.workspace_id, f.job_id, f.status, f.files, coalesce(r.rows, 0) AS rows
FROM files f LEFT JOIN rows r USING (workspace_id, job_id, status)
