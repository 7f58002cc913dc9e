WITH named AS (
    SELECT DISTINCT workspace_id, file_id, filename, location,
        CASE WHEN regexp_matches(filename, '\.[jJ][pP][eE]?[gG]$') THEN 'jpg'
             WHEN regexp_matches(filename, '\.[tT][iI][fF][fF]?$') THEN 'tif' END AS claimed
    FROM file_catalog
    WHERE file_type IN (1, 3)
), heads AS (
    SELECT DISTINCT location,
        CASE WHEN starts_with(hex(content), 'FFD8FFE0') THEN 'jpg'
             WHEN starts_with(hex(content), '49492A') THEN 'tif' END AS detected
    FROM file_blobs
)
SELECT workspace_id, file_id, filename, location, claimed, detected
FROM named JOIN heads USING (location)
WHERE claimed != detected
