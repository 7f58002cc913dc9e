-- One content value per distinct location.
SELECT DISTINCT location, content FROM file_blobs
