WITH rollup AS (
    SELECT file_name, start_ts, end_ts, (src, dst, application, dport) AS key,
        sum(total_volume) AS volume
    FROM $valid_flows
    GROUP BY ALL
),
files AS (SELECT DISTINCT file_name, start_ts, end_ts FROM rollup),
pairs AS (
    SELECT a.file_name AS file_a, b.file_name AS file_b,
        date_diff('minute', greatest(a.start_ts, b.start_ts), least(a.end_ts, b.end_ts)) AS shared
    FROM files a JOIN files b ON a.file_name < b.file_name
    WHERE shared > 0
)
SELECT file_a, file_b, shared::INTEGER AS overlap_minutes, count(b.volume) AS shared_keys,
    coalesce(sum(a.volume) FILTER (b.volume IS NOT NULL), 0)::BIGINT AS volume_a,
    coalesce(sum(b.volume), 0)::BIGINT AS volume_b
FROM pairs
JOIN rollup a ON a.file_name = file_a
LEFT JOIN rollup b ON b.file_name = file_b AND b.key = a.key
GROUP BY ALL
