WITH busy AS (
    SELECT application, date_trunc('hour', start_ts) AS hour_start, sum(total_volume) AS volume
    FROM $valid_flows
    GROUP BY ALL
),
grid AS (
    SELECT application, unnest((SELECT list(DISTINCT hour_start) FROM busy)) AS hour_start
    FROM (SELECT DISTINCT application FROM busy)
)
SELECT application, hour_start, coalesce(volume, 0)::BIGINT AS total_volume,
    avg(total_volume) OVER (series RANGE INTERVAL 23 HOURS PRECEDING) AS mean_24h,
    sum(total_volume) OVER series::BIGINT AS running_volume
FROM grid LEFT JOIN busy USING (application, hour_start)
WINDOW series AS (PARTITION BY application ORDER BY hour_start)
