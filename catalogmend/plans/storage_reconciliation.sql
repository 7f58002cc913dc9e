WITH named AS (
    SELECT location, count(DISTINCT (workspace_id, file_id)) AS files
    FROM file_catalog
    WHERE location IS NOT NULL
    GROUP BY location
)
SELECT location, 'missing' AS problem, files
FROM named
WHERE location NOT IN (SELECT location FROM file_blobs WHERE location IS NOT NULL)
UNION ALL
SELECT DISTINCT location, 'unlisted', 0
FROM file_blobs
WHERE location IS NOT NULL AND location NOT IN (SELECT location FROM named)
