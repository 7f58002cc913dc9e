-- Every job's n pending files with the lowest file ids.
-- Parameters: {batch_size}.
WITH pending AS (
  SELECT DISTINCT workspace_id, job_id, file_id, filename, location FROM worklist WHERE status = 0
)
SELECT workspace_id, job_id, file_id, filename, location FROM (
  SELECT *, row_number() OVER (PARTITION BY workspace_id, job_id ORDER BY file_id) AS rn FROM pending
) WHERE rn <= {batch_size}
