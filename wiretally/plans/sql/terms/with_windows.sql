-- `names` with the token and window of `file_name`, all null unless it is a capture name.
SELECT * EXCLUDE (end_time),
    CASE WHEN start_ts IS NOT NULL THEN file_name[5:26] END AS file_token,
    end_time + CASE WHEN end_time <= start_ts THEN INTERVAL 1 DAY ELSE INTERVAL 0 DAY END AS end_ts
FROM (
    SELECT * EXCLUDE (day),
        try_strptime(day || file_name[15:20], '%Y-%m-%d_%H-%M') AS start_ts,
        try_strptime(day || file_name[21:26], '%Y-%m-%d_%H-%M') AS end_time
    FROM (
        SELECT *,
            CASE WHEN file_name[5:8] <> '0000' AND regexp_full_match(
                file_name, '[Tt][Aa][Pp]_\d{4}-\d\d-\d\d(_([01]\d|2[0-3])-[0-5]\d){2}\.[Cc][Ss][Vv]'
            ) THEN file_name[5:14] END AS day
        FROM names
    )
)
