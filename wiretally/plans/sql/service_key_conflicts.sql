SELECT file_id, dest_address, dest_port, count(*) AS entries,
    count(DISTINCT app_name) AS distinct_names,
    min(app_name) AS first_name, max(app_name) AS last_name
FROM $lookup_rows
WHERE complete AND NOT overlong
GROUP BY ALL
HAVING entries > 1
