SELECT src_cidr, dst, min(dport) AS port_from, max(dport) AS port_to,
    count(DISTINCT src) AS sources, count(*) AS flows, max(start_ts) AS last_ts
FROM (
    SELECT *, dport - dense_rank() OVER (PARTITION BY src_cidr, dst ORDER BY dport) AS run
    FROM $valid_flows
    WHERE dst_to_src > 0 AND dport BETWEEN 0 AND 65535
)
GROUP BY src_cidr, dst, run
