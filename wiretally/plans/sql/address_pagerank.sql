WITH RECURSIVE edges AS (SELECT DISTINCT src, dst FROM $service_flows WHERE src <> dst),
nodes AS (
    SELECT address, count(*) FILTER (address = dst) AS in_degree,
        count(*) FILTER (address = src) AS out_degree, count(*) OVER () AS n
    FROM (SELECT *, unnest([src, dst]) AS address FROM edges)
    GROUP BY address
),
ranks AS (
    SELECT 0 AS iteration, *, 1 / n AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, address, in_degree, out_degree, n,
        0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(if(out_degree = 0, score, 0)) OVER () / n)
    FROM ranks
    LEFT JOIN (
        SELECT dst AS address, sum(score / out_degree) AS inflow
        FROM ranks JOIN edges ON src = address
        GROUP BY dst
    ) USING (address)
    WHERE iteration < 20
)
SELECT address, in_degree, out_degree, score FROM ranks WHERE iteration = 20
