SELECT dest_address, dest_port, app_name, count(src) AS flows, count(DISTINCT src) AS clients,
    count(DISTINCT flow_day) AS active_days, coalesce(sum(total_volume), 0)::BIGINT AS total_volume,
    first(file_token ORDER BY end_ts DESC, start_ts) AS last_seen
FROM service_map LEFT JOIN $valid_flows ON dest_address = dst AND dest_port = dport
GROUP BY ALL
