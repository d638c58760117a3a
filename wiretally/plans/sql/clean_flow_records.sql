SELECT file_token, start_ts, end_ts, src, dst, application, dport,
    total_volume, dst_to_src, src_to_dst, src_int, dst_int,
    md5(src || '|' || dst || '|' || dport) AS unique_key
FROM $valid_flows
