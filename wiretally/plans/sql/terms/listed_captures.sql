WITH names AS (FROM capture_files) FROM $with_windows WHERE file_token IS NOT NULL
