WITH spellings AS (SELECT DISTINCT src AS spelling FROM stored_totals),
allowed AS (
    SELECT number >> 8 AS subnet, dst, dport
    FROM stored_totals JOIN $with_numbers ON spelling = src
    WHERE dst_to_src > 0
),
blocked AS (
    FROM $valid_flows f
    ANTI JOIN allowed a ON subnet = src_int >> 8 AND a.dst = f.dst AND a.dport = f.dport
    WHERE dst_to_src > 0 AND f.dport BETWEEN 0 AND 65535
)
SELECT src_cidr, dst, dport, app_name, count(DISTINCT src) AS sources, count(*) AS flows,
    sum(total_volume)::BIGINT AS total_volume, min(start_ts) AS first_ts, max(start_ts) AS last_ts
FROM blocked LEFT JOIN service_map ON dest_address = dst AND dest_port = dport
GROUP BY ALL
