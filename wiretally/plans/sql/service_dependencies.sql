SELECT caller, app_name AS callee, count(DISTINCT (src, dst)) AS address_pairs, count(*) AS flows,
    sum(total_volume)::BIGINT AS total_volume, max(start_ts) AS last_ts
FROM $service_flows
JOIN (SELECT DISTINCT dest_address AS src, app_name AS caller FROM service_map) USING (src)
WHERE caller <> app_name
GROUP BY ALL
