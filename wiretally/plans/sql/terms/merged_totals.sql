WITH flows AS (FROM $valid_flows JOIN $new_captures USING (file_name))
SELECT src, dst, application, dport,
    coalesce(s.total_volume, 0) + coalesce(n.total_volume, 0) AS total_volume,
    coalesce(s.dst_to_src, 0) + coalesce(n.dst_to_src, 0) AS dst_to_src,
    coalesce(s.src_to_dst, 0) + coalesce(n.src_to_dst, 0) AS src_to_dst,
    if(s.last_seen IS NULL OR n.last_seen_ts > s.last_seen_ts, n.last_seen, s.last_seen)
        AS last_seen,
    greatest(s.last_seen_ts, n.last_seen_ts) AS last_seen_ts,
    CASE WHEN s.last_seen IS NULL THEN 'inserted' WHEN n.last_seen IS NULL THEN 'kept'
        ELSE 'updated' END AS change_kind
FROM stored_totals s FULL JOIN $flow_totals n USING (src, dst, application, dport)
