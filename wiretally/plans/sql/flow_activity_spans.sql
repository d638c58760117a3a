WITH sightings AS (
    SELECT src, dst, application, dport, start_ts, end_ts, sum(total_volume) AS volume
    FROM $valid_flows
    GROUP BY ALL
),
starts AS (
    SELECT DISTINCT src, dst, application, dport, start_ts, start_ts AS span_start
    FROM sightings s
    WHERE NOT EXISTS (
        FROM sightings e
        WHERE e.src = s.src AND e.dst = s.dst AND e.application = s.application
            AND e.dport = s.dport AND e.start_ts < s.start_ts AND e.end_ts >= s.start_ts
    )
)
SELECT src, dst, application, dport, span_start, max(end_ts) AS span_end, count(*) AS windows,
    sum(volume)::BIGINT AS total_volume
FROM sightings ASOF JOIN starts USING (src, dst, application, dport, start_ts)
GROUP BY ALL
