WITH raw AS (
    SELECT file_name, count(*) AS raw_rows, count(*) - count(DISTINCT r) AS repeated_rows
    FROM flow_records r
    GROUP BY file_name
),
valid AS (
    SELECT file_name, count(*) AS valid_rows,
        count(DISTINCT (src, dst, application, dport)) AS flow_keys,
        count(*) FILTER (total_volume <> dst_to_src::HUGEINT + src_to_dst) AS unbalanced_rows,
        count(*) FILTER (total_volume < 0 OR dst_to_src < 0 OR src_to_dst < 0) AS negative_rows,
        count(*) FILTER (dport NOT BETWEEN 0 AND 65535) AS odd_port_rows
    FROM $valid_flows
    GROUP BY file_name
)
SELECT file_name, coalesce(COLUMNS('.*_(rows|keys)'), 0)
FROM capture_files FULL JOIN raw USING (file_name) LEFT JOIN valid USING (file_name)
