-- The first request per workspace and job.
WITH admitted AS (
  SELECT workspace_id, job_id, search_id, created_on FROM (
    SELECT *, row_number() OVER (PARTITION BY workspace_id, job_id ORDER BY created_on, search_id) AS rn
    FROM repair_requests) WHERE rn = 1
)
SELECT * FROM admitted
