WITH covered AS (SELECT DISTINCT start_ts, end_ts FROM $valid_flows),
gaps AS (
    SELECT a.end_ts AS gap_start, min(b.start_ts) AS gap_end
    FROM covered a JOIN covered b ON b.end_ts > a.end_ts
    GROUP BY a.end_ts
    HAVING gap_end > gap_start
)
SELECT gap_start, gap_end, date_diff('minute', gap_start, gap_end) AS gap_minutes,
    count(file_name) AS empty_files
FROM gaps LEFT JOIN $listed_captures ON start_ts < gap_end AND end_ts > gap_start
GROUP BY ALL
