WITH names AS (FROM capture_files)
SELECT file_name,
    CASE
        WHEN file_token IS NOT NULL THEN 'capture'
        WHEN regexp_full_match(file_name, '(?s)[Tt][Aa][Pp]_.*\.[Cc][Ss][Vv]') THEN 'bad_name'
        ELSE 'ignored'
    END AS status,
    file_token, start_ts, end_ts, date_diff('minute', start_ts, end_ts)::INTEGER AS window_minutes
FROM $with_windows
