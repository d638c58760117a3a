WITH unnamed AS (
    SELECT *, count(*) OVER (PARTITION BY dst, dport, application) AS application_flows
    FROM $valid_flows ANTI JOIN service_map ON dest_address = dst AND dest_port = dport
    WHERE dst_inside
)
SELECT dst, dport, hostname AS dst_hostname, count(DISTINCT src) AS clients, count(*) AS flows,
    sum(total_volume)::BIGINT AS total_volume,
    first(application ORDER BY application_flows DESC, application) AS top_application
FROM unnamed LEFT JOIN $hostnames ON address = dst
GROUP BY ALL
HAVING clients >= 2
