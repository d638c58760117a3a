WITH flows AS (FROM $valid_flows),
activity AS (
    SELECT src, dst, application, dport, s.total_volume,
        greatest(s.last_seen_ts, f.last_seen_ts) AS last_active_ts,
        epoch_us(max(last_active_ts) OVER ()) - epoch_us(last_active_ts) AS idle
    FROM stored_totals s FULL JOIN $flow_totals f USING (src, dst, application, dport)
)
SELECT src, dst, application, dport, total_volume, last_active_ts,
    (idle // 86400000000)::INTEGER AS idle_days, hostname AS dst_hostname, app_name
FROM activity
LEFT JOIN $hostnames ON address = dst
LEFT JOIN service_map ON dest_address = dst AND dest_port = dport
WHERE total_volume IS NOT NULL AND idle > 21 * 86400000000
