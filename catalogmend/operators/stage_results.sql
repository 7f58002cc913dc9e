-- The job's rows with status-1 outcomes staged at 3 or parked at 5.
-- Parameters: {workspace_id}, {job_id}.
WITH job AS (SELECT * FROM worklist WHERE workspace_id = {workspace_id} AND job_id = {job_id}),
blob AS (
  SELECT location, min(rpad(substr(hex(content), 1, 16), 16, '0')) AS header_hex FROM file_blobs GROUP BY location
),
detected AS (
  SELECT j.*, b.header_hex,
         CASE WHEN b.header_hex IS NULL THEN NULL
              WHEN starts_with(b.header_hex, 'FFD8FFE0') THEN 'jpg'
              WHEN starts_with(b.header_hex, '49492A') THEN 'tif' ELSE '' END AS extension
  FROM job j LEFT JOIN blob b ON b.location = j.location
), measured AS (
  SELECT *, length(filename || '.' || extension) + length(regexp_replace(filename || '.' || extension, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS units FROM detected
)
SELECT workspace_id, job_id, file_id,
       CASE WHEN status = 1 AND extension IS NOT NULL AND units <= 200 THEN filename || '.' || extension ELSE filename END AS filename,
       location,
       CASE WHEN status <> 1 THEN status WHEN extension IS NULL OR units > 200 THEN 5 ELSE 3 END AS status
FROM measured
