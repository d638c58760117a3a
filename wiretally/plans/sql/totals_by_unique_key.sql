SELECT src, dst, dport, md5(src || '|' || dst || '|' || dport) AS unique_key,
    list(DISTINCT application ORDER BY application) AS applications,
    sum(total_volume)::BIGINT AS total_volume,
    sum(dst_to_src)::BIGINT AS dst_to_src,
    sum(src_to_dst)::BIGINT AS src_to_dst,
    first(file_token ORDER BY end_ts DESC, start_ts) AS last_seen
FROM $valid_flows
GROUP BY ALL
