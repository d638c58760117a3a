WITH flows AS (SELECT *, row_number() OVER () AS flow FROM $valid_flows),
ends AS (
    SELECT *, regexp_replace(address, '\d+\z', '0/24') AS cidr,
        row_number() OVER (PARTITION BY flow, cidr) = 1 AS counts
    FROM (SELECT flow, total_volume, unnest([src, dst]) AS address FROM flows)
    WHERE address NOT IN (SELECT address FROM $hostnames)
)
SELECT cidr, count(DISTINCT address) AS addresses, count(DISTINCT flow) AS flows,
    sum(total_volume) FILTER (counts)::BIGINT AS total_volume
FROM ends
GROUP BY cidr
