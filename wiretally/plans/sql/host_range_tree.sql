WITH ranges AS (FROM $host_ranges)
SELECT r.cidr, r.range_name, r.entries, r.distinct_names,
    arg_max(p.cidr, p.prefix_len) AS parent_cidr, count(p.cidr)::INTEGER AS depth
FROM ranges r
LEFT JOIN ranges p ON r.start_int BETWEEN p.start_int AND p.end_int AND p.prefix_len < r.prefix_len
GROUP BY ALL
