-- First 8 bytes of each location as 16 upper-case hex digits, zero-padded.
SELECT DISTINCT location, rpad(substr(hex(content), 1, 16), 16, '0') AS header_hex FROM file_blobs
