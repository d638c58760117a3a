WITH uploads AS (
    SELECT src, flow_day, dst, sum(src_to_dst) AS sent
    FROM $valid_flows
    WHERE src_inside AND NOT dst_inside
    GROUP BY ALL
),
daily AS (
    SELECT src, flow_day, sum(sent)::BIGINT AS sent_volume,
        first(dst ORDER BY sent DESC, dst) AS top_dst
    FROM uploads
    GROUP BY ALL
)
SELECT d.src, d.flow_day, hostname, d.sent_volume, median(e.sent_volume) AS baseline, d.top_dst
FROM daily d
JOIN daily e ON e.src = d.src AND d.flow_day - e.flow_day BETWEEN 1 AND 7
LEFT JOIN $hostnames ON address = d.src
GROUP BY d.src, d.flow_day, hostname, d.sent_volume, d.top_dst
HAVING count(*) >= 3 AND baseline > 0 AND d.sent_volume >= 10 * baseline
