-- Each destination climbs the hierarchy until a block with enough unclaimed flows claims it.
WITH RECURSIVE counts AS (SELECT dst_int, count(*) AS n FROM $valid_flows GROUP BY dst_int),
climb AS (
    SELECT 33 AS prefix_len, dst_int, n, false AS claimed FROM counts
    UNION ALL
    SELECT prefix_len - 1, dst_int, n,
        100 * sum(n) OVER (PARTITION BY dst_int >> (33 - prefix_len)) >= (SELECT sum(n) FROM counts)
    FROM climb
    WHERE NOT claimed AND prefix_len > 0
),
heavy AS (
    SELECT prefix_len, dst_int >> (32 - prefix_len) << (32 - prefix_len) AS block,
        sum(n)::BIGINT AS own_flows
    FROM climb
    WHERE claimed
    GROUP BY ALL
)
SELECT format('{}.{}.{}.{}/{}', block >> 24, block >> 16 & 255, block >> 8 & 255, block & 255,
        prefix_len) AS cidr,
    prefix_len, own_flows, sum(n)::BIGINT AS all_flows
FROM heavy JOIN counts ON dst_int >> (32 - prefix_len) = block >> (32 - prefix_len)
GROUP BY ALL
