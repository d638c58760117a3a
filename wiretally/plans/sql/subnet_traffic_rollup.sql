SELECT format('{}.{}.{}.0/{}', block >> 24, block >> 16 & 255, block >> 8 & 255, prefix_len)
        AS cidr,
    prefix_len, count(*) AS flows,
    count(DISTINCT src) AS sources, count(DISTINCT dst) AS destinations,
    sum(total_volume)::BIGINT AS total_volume,
    sum(dst_to_src)::BIGINT AS dst_to_src,
    sum(src_to_dst)::BIGINT AS src_to_dst
FROM (
    SELECT *, src_int >> (32 - prefix_len) << (32 - prefix_len) AS block
    FROM (SELECT *, unnest([24, 16, 8, 0]) AS prefix_len FROM $valid_flows)
)
GROUP BY ALL
