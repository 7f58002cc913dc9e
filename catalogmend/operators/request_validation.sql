-- Every distinct request row: admitted, repeat or unknown_search.
WITH admitted AS (
  SELECT workspace_id, job_id, search_id, created_on FROM (
    SELECT *, row_number() OVER (PARTITION BY workspace_id, job_id ORDER BY created_on, search_id) AS rn
    FROM repair_requests) WHERE rn = 1
)
SELECT r.workspace_id, r.job_id, r.search_id, r.created_on,
       CASE WHEN a.search_id <> r.search_id OR a.created_on <> r.created_on THEN 'repeat'
            WHEN NOT EXISTS (SELECT 1 FROM saved_searches s WHERE s.workspace_id = r.workspace_id AND s.search_id = r.search_id)
              THEN 'unknown_search'
            ELSE 'admitted' END AS status
FROM (SELECT DISTINCT * FROM repair_requests) r JOIN admitted a USING (workspace_id, job_id)
