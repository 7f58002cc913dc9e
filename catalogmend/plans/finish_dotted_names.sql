WITH heads AS (
    SELECT DISTINCT location, rpad(left(hex(content), 16), 16, '0') AS header_hex FROM file_blobs
), named AS (
    SELECT DISTINCT workspace_id, file_id, filename, header_hex,
        CASE WHEN header_hex IS NULL THEN NULL
             WHEN starts_with(header_hex, 'FFD8FFE0') OR starts_with(header_hex, 'FFD8FFE1') OR starts_with(header_hex, 'FFD8FFDB') THEN 'jpg'
             WHEN starts_with(header_hex, '49492A00') OR starts_with(header_hex, '4D4D002A') THEN 'tif'
             WHEN header_hex = '89504E470D0A1A0A' THEN 'png'
             WHEN starts_with(header_hex, '25504446') THEN 'pdf'
             ELSE '' END AS extension
    FROM file_catalog LEFT JOIN heads USING (location)
    WHERE file_type IN (1, 3) AND ends_with(filename, '.')
), judged AS (
    -- Characters above U+FFFF take two UTF-16 units.
    SELECT *, CASE WHEN extension IS NULL THEN 'unreadable'
                   WHEN length(filename || extension) + length(regexp_replace(filename, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 200 THEN 'name_too_long'
                   WHEN extension = '' THEN 'unknown'
                   ELSE extension END AS outcome
    FROM named
)
SELECT workspace_id, file_id, filename, header_hex, extension,
    CASE WHEN outcome = extension THEN filename || extension END AS new_filename, outcome
FROM judged
