WITH full_blocks AS (
    SELECT app_name, host_bits, src_int >> host_bits << host_bits AS block, count(*) AS addresses
    FROM (
        SELECT *, unnest(range(33)) AS host_bits
        FROM (SELECT DISTINCT app_name, src_int FROM $service_flows)
    )
    GROUP BY app_name, host_bits, block
    HAVING addresses = 1::BIGINT << host_bits
)
SELECT app_name,
    format('{}.{}.{}.{}/{}', block >> 24, block >> 16 & 255, block >> 8 & 255, block & 255,
        32 - host_bits) AS cidr,
    addresses
FROM full_blocks
QUALIFY count(*) OVER (PARTITION BY app_name, host_bits, block >> (host_bits + 1)) = 1
