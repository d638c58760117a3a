-- Every delivery with its window, its `fault` if it is not sound, and whether it is still there.
WITH records AS (FROM $inbox_rows)
SELECT file_id, file_name, arrived_at, file_token, start_ts, end_ts, missing_titles,
    CASE
        WHEN file_token IS NULL THEN 'bad_name'
        WHEN missing_titles IS NOT NULL THEN 'missing_columns'
        WHEN bool_or(overlong) THEN 'overlong_line'
        WHEN bool_or(reason = 'wide_port') THEN 'wide_port'
    END AS fault,
    row_number() OVER (PARTITION BY file_name ORDER BY arrived_at DESC, file_id DESC) = 1
        AS is_current
FROM $checked_records
GROUP BY file_id, file_name, arrived_at, file_token, start_ts, end_ts, missing_titles
