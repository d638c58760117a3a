WITH records AS (FROM flow_records)
FROM $listed_captures
WHERE file_name NOT IN (SELECT file_name FROM $checked_records WHERE reason = 'wide_port')
