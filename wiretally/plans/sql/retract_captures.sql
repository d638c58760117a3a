WITH counted AS (SELECT *, end_ts - start_ts <> INTERVAL 15 MINUTES AS withdrawn FROM $valid_flows),
flows AS (FROM counted WHERE NOT withdrawn),
affected AS (
    SELECT src, dst, application, dport, sum(total_volume)::BIGINT AS withdrawn_volume
    FROM counted
    WHERE withdrawn
    GROUP BY ALL
)
SELECT src, dst, application, dport, if(last_seen IS NULL, 'deleted', 'corrected') AS action,
    withdrawn_volume, total_volume, dst_to_src, src_to_dst, last_seen
FROM affected LEFT JOIN $flow_totals USING (src, dst, application, dport)
