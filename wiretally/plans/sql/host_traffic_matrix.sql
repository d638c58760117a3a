SELECT coalesce(s.hostname, src) AS src_label, coalesce(d.hostname, dst) AS dst_label,
    count(DISTINCT (src, dst)) AS address_pairs, count(*) AS flows,
    sum(total_volume)::BIGINT AS total_volume,
    sum(dst_to_src)::BIGINT AS dst_to_src,
    sum(src_to_dst)::BIGINT AS src_to_dst
FROM $valid_flows
LEFT JOIN $hostnames s ON s.address = src
LEFT JOIN $hostnames d ON d.address = dst
GROUP BY ALL
