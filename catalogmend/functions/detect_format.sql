-- Extension per location from the two fixed signatures.
SELECT location,
       CASE WHEN starts_with(h, 'FFD8FFE0') THEN 'jpg' WHEN starts_with(h, '49492A') THEN 'tif' ELSE '' END AS extension
FROM (SELECT DISTINCT location, rpad(substr(hex(content), 1, 16), 16, '0') AS h FROM file_blobs)
