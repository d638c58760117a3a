WITH weeks AS (SELECT DISTINCT date_trunc('week', start_ts)::DATE AS week_start FROM $valid_flows),
clients AS (
    SELECT week_start, app_name, src,
        sum(total_volume) FILTER (flow_day >= week_start) AS volume,
        sum(total_volume) FILTER (flow_day < week_start) AS previous
    FROM weeks JOIN $service_flows ON flow_day BETWEEN week_start - 7 AND week_start + 6
    WHERE week_start - 7 IN (FROM weeks)
    GROUP BY ALL
)
SELECT week_start, app_name,
    coalesce(sum(volume), 0)::BIGINT AS total_volume,
    coalesce(sum(previous), 0)::BIGINT AS previous_volume,
    count(*) - count(previous) AS new_clients,
    count(*) - count(volume) AS lost_clients,
    count(volume + previous) AS kept_clients
FROM clients
GROUP BY ALL
