WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([src, dst]) AS address, unnest([src_int, dst_int]) AS number,
        unnest([dst, src]) AS neighbour
    FROM $service_flows
    WHERE src <> dst AND src IN (SELECT dest_address FROM service_map)
        AND dport NOT IN (53, 88, 123, 389)
),
reach AS (
    SELECT address, address AS member, number FROM links
    UNION SELECT neighbour, member, r.number FROM reach r JOIN links USING (address)
)
SELECT address, arg_min(member, number) AS group_address, count(*) AS group_size
FROM reach
GROUP BY address
