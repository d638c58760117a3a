SELECT address, cidr, prefix_len, range_name,
    row_number() OVER (PARTITION BY address ORDER BY prefix_len DESC)::INTEGER AS match_rank
FROM (
    SELECT DISTINCT unnest([src, dst]) AS address, unnest([src_int, dst_int]) AS number
    FROM $valid_flows
)
JOIN $host_ranges ON number BETWEEN start_int AND end_int
