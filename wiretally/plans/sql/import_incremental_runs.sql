WITH taken AS (
    SELECT file_name, date_trunc('week', arrived_at) AS run
    FROM $sound_captures
    QUALIFY row_number() OVER (PARTITION BY file_token ORDER BY run, file_name) = 1
)
SELECT src, dst, application, dport,
    sum(total_volume)::BIGINT AS total_volume,
    sum(dst_to_src)::BIGINT AS dst_to_src,
    sum(src_to_dst)::BIGINT AS src_to_dst,
    first(file_token ORDER BY end_ts DESC, run, start_ts) AS last_seen,
    max(end_ts) AS last_seen_ts
FROM $valid_flows JOIN taken USING (file_name)
GROUP BY ALL
