SELECT flow_day, count(*) AS flows, sum(total_volume)::BIGINT AS total_volume,
    count(s.hostname) AS src_named, count(d.hostname) AS dst_named,
    count(app_name) AS service_named, count(s.hostname || d.hostname || app_name) AS fully_named,
    sum(if((s.hostname || d.hostname || app_name) IS NULL, 0, total_volume))::BIGINT
        AS fully_named_volume
FROM $valid_flows
LEFT JOIN $hostnames s ON s.address = src
LEFT JOIN $hostnames d ON d.address = dst
LEFT JOIN service_map ON dest_address = dst AND dest_port = dport
GROUP BY flow_day
