WITH names AS (
    SELECT file_name, count(*) AS raw_rows,
        list_sort(list([src, dst, application, dport, total_volume, dst_to_src, src_to_dst]))
            AS content
    FROM flow_records
    GROUP BY file_name
)
SELECT file_name, first(file_name) OVER copies AS original_name, raw_rows,
    coalesce(file_token = first(file_token) OVER copies, false) AS same_token
FROM $with_windows
WINDOW copies AS (PARTITION BY content ORDER BY file_name)
QUALIFY file_name <> original_name
