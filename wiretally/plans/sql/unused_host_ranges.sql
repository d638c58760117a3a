SELECT cidr, r.range_name, count(address) AS observed_addresses,
    if(count(address) = 0, 'silent', 'shadowed') AS status
FROM $host_ranges r LEFT JOIN $range_matches USING (cidr)
GROUP BY cidr, r.range_name
HAVING count(*) FILTER (match_rank = 1) = 0
