-- The valid flows among `records`.
SELECT * EXCLUDE (reason) REPLACE (
        try_cast(dport AS INTEGER) AS dport,
        try_cast(total_volume AS BIGINT) AS total_volume,
        try_cast(dst_to_src AS BIGINT) AS dst_to_src,
        try_cast(src_to_dst AS BIGINT) AS src_to_dst
    ),
    start_ts::DATE AS flow_day,
    regexp_replace(src, '\d+\z', '0/24') AS src_cidr,
    src_int >> 24 = 10 OR src_int >> 20 = 2753 OR src_int >> 16 = 49320 AS src_inside,
    dst_int >> 24 = 10 OR dst_int >> 20 = 2753 OR dst_int >> 16 = 49320 AS dst_inside
FROM $checked_records
WHERE reason IS NULL
