-- Catalog rows with a non-NULL name without a dot.
SELECT * FROM file_catalog WHERE filename IS NOT NULL AND strpos(filename, '.') = 0
