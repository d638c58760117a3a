WITH unanswered AS (FROM $valid_flows WHERE dst_to_src = 0),
probes AS (
    SELECT *, 'horizontal' AS scan_kind, dport::VARCHAR AS target, dst AS probe FROM unanswered
    UNION ALL SELECT *, 'vertical', dst, dport::VARCHAR FROM unanswered
)
SELECT src, flow_day, scan_kind, target, count(DISTINCT probe) AS probed,
    min(start_ts) AS first_ts, max(start_ts) AS last_ts
FROM probes
GROUP BY ALL
HAVING probed >= 20
