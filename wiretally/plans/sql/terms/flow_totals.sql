-- The totals of `flows`.
SELECT src, dst, application, dport,
    sum(total_volume)::BIGINT AS total_volume,
    sum(dst_to_src)::BIGINT AS dst_to_src,
    sum(src_to_dst)::BIGINT AS src_to_dst,
    first(file_token ORDER BY end_ts DESC, start_ts) AS last_seen,
    max(end_ts) AS last_seen_ts
FROM flows
GROUP BY ALL
