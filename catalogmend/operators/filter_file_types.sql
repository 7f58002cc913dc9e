-- Catalog rows of image types 1 and 3.
SELECT * FROM file_catalog WHERE file_type IN (1, 3)
