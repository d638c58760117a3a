WITH flows AS (FROM $valid_flows),
ends AS (
    SELECT src AS address, dst AS peer, true AS is_src, src_to_dst AS sent, dst_to_src AS received,
        start_ts
    FROM flows
    UNION ALL SELECT dst, src, false, dst_to_src, src_to_dst, start_ts FROM flows
)
SELECT address, hostname,
    count(*) FILTER (is_src) AS flows_out, count(*) FILTER (NOT is_src) AS flows_in,
    sum(sent)::BIGINT AS sent_volume, sum(received)::BIGINT AS received_volume,
    count(DISTINCT peer) FILTER (peer <> address) AS peers,
    min(start_ts) AS first_ts, max(start_ts) AS last_ts
FROM ends LEFT JOIN $hostnames USING (address)
GROUP BY ALL
