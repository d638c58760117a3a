SELECT flow_day, src, dst, application, dport, count(*) AS flows,
    sum(total_volume)::BIGINT AS total_volume,
    sum(dst_to_src)::BIGINT AS dst_to_src,
    sum(src_to_dst)::BIGINT AS src_to_dst,
    date_trunc('week', max(arrived_at))::DATE AS updated_week
FROM $valid_flows JOIN capture_files USING (file_name)
GROUP BY ALL
