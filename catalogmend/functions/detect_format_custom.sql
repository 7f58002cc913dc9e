-- Extension per location from the extended signature list, first match wins.
SELECT location,
       CASE WHEN starts_with(h, 'FFD8FFE0') THEN 'jpg'
            WHEN starts_with(h, 'FFD8FFE1') THEN 'jpg'
            WHEN starts_with(h, 'FFD8FFDB') THEN 'jpg'
            WHEN starts_with(h, '49492A00') THEN 'tif'
            WHEN starts_with(h, '4D4D002A') THEN 'tif'
            WHEN starts_with(h, '89504E470D0A1A0A') THEN 'png'
            WHEN starts_with(h, '25504446') THEN 'pdf'
            ELSE '' END AS extension
FROM (SELECT DISTINCT location, rpad(substr(hex(content), 1, 16), 16, '0') AS h FROM file_blobs)
