SELECT c.start_ts::DATE AS flow_day,
    count(DISTINCT file_name) AS files,
    count(DISTINCT file_name) FILTER (delay > 3600000000) AS late_files,
    floor(max(delay) / 1000000)::BIGINT AS max_delay_seconds,
    coalesce(sum(total_volume), 0)::BIGINT AS total_volume,
    coalesce(sum(total_volume) FILTER (delay > 3600000000), 0)::BIGINT AS late_volume
FROM (SELECT *, epoch_us(arrived_at) - epoch_us(end_ts) AS delay FROM $listed_captures) c
LEFT JOIN $valid_flows USING (file_name)
GROUP BY 1
