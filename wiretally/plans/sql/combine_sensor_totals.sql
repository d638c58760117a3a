SELECT src, dst, application, dport,
    sum(total_volume) FILTER (sensor = 'main')::BIGINT AS main_volume,
    sum(total_volume) FILTER (sensor = 'inbox')::BIGINT AS inbox_volume,
    if(count(DISTINCT sensor) = 2, 'both', min(sensor)) AS seen_by,
    first(file_token ORDER BY end_ts DESC, start_ts) AS last_seen
FROM (
    SELECT *, 'main' AS sensor FROM $valid_flows
    UNION ALL BY NAME SELECT *, 'inbox' AS sensor FROM $ingested_inbox_flows
)
GROUP BY ALL
