SELECT file_name, src, dst, application, dport, file_token, end_ts, count(*) AS flows,
    sum(total_volume)::BIGINT AS total_volume,
    sum(dst_to_src)::BIGINT AS dst_to_src,
    sum(src_to_dst)::BIGINT AS src_to_dst
FROM $valid_flows
GROUP BY ALL
