-- New name of each new candidate: name, dot, extension (no length check).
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
),
blob AS (
  SELECT location, min(rpad(substr(hex(content), 1, 16), 16, '0')) AS header_hex FROM file_blobs GROUP BY location
),
detected AS (
  SELECT c.*, b.header_hex,
         CASE WHEN b.header_hex IS NULL THEN NULL
              WHEN starts_with(b.header_hex, 'FFD8FFE0') THEN 'jpg'
              WHEN starts_with(b.header_hex, '49492A') THEN 'tif'
              ELSE '' END AS extension
  FROM candidate c LEFT JOIN blob b ON b.location = c.location
),
measured AS (
  SELECT *, filename || '.' || extension AS proposed,
         length(filename || '.' || extension) + length(regexp_replace(filename || '.' || extension, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS units
  FROM detected
),
plan AS (
  SELECT workspace_id, CAST({job_id} AS INTEGER) AS job_id, file_id, filename, location, header_hex, extension,
         CASE WHEN extension IS NULL OR units > 200 THEN NULL ELSE proposed END AS new_filename,
         CASE WHEN extension IS NULL THEN 'unreadable'
              WHEN units > 200 THEN 'name_too_long'
              WHEN extension = '' THEN 'unknown'
              ELSE extension END AS outcome
  FROM measured
)
SELECT workspace_id, file_id, filename, extension, filename || '.' || extension AS new_filename FROM measured
