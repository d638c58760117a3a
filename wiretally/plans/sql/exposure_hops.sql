WITH RECURSIVE calls AS (
    SELECT DISTINCT src, src_inside, dst, dst_int FROM $service_flows WHERE dst_inside
),
reached(address, hops, entry) USING KEY (address) AS (
    SELECT DISTINCT dst, 1, {number: dst_int, address: dst} FROM calls WHERE NOT src_inside
    UNION ALL
    SELECT dst, min(hops) + 1, min(entry)
    FROM reached JOIN calls ON src = address
    WHERE dst NOT IN (SELECT address FROM recurring.reached)
    GROUP BY dst
)
SELECT address, hostname, hops, entry.address AS entry_address
FROM reached LEFT JOIN $hostnames USING (address)
