WITH records AS (FROM $inbox_rows)
SELECT header_text, missing_titles, count(DISTINCT file_id) AS deliveries,
    min(r.arrived_at) AS first_arrival, max(r.arrived_at) AS last_arrival,
    count(*) FILTER (present) AS raw_rows,
    count(*) FILTER (overlong) AS overlong_rows,
    count(*) FILTER (reason IS NULL AND NOT overlong) AS valid_rows
FROM $checked_records r JOIN inbox_files USING (file_id)
WHERE file_token IS NOT NULL
GROUP BY ALL
