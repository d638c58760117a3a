WITH sources AS (
    SELECT flow_day, src, sum(total_volume)::BIGINT AS total_volume FROM $valid_flows GROUP BY ALL
)
SELECT flow_day,
    row_number() OVER (PARTITION BY flow_day ORDER BY total_volume DESC, src)::INTEGER AS day_rank,
    src, hostname, total_volume,
    total_volume / nullif(sum(total_volume) OVER (PARTITION BY flow_day), 0) AS volume_share
FROM sources LEFT JOIN $hostnames ON address = src
QUALIFY day_rank <= 10
