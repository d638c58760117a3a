WITH flows AS (
    SELECT f.*, edition
    FROM $valid_flows f
    LEFT JOIN (FROM $editions WHERE kind = 'hosts')
        ON start_ts >= valid_from AND start_ts < coalesce(valid_to, 'infinity')
),
named AS (
    SELECT src, s.edition, first(range_name ORDER BY prefix_len DESC, range_name) AS hostname
    FROM (SELECT DISTINCT src, src_int, edition FROM flows) s
    JOIN $edition_entries e ON e.edition = s.edition AND src_int BETWEEN start_int AND end_int
    GROUP BY ALL
)
SELECT src, hostname, count(*) AS flows, sum(total_volume)::BIGINT AS total_volume,
    min(start_ts) AS first_ts, max(start_ts) AS last_ts
FROM flows LEFT JOIN named USING (src, edition)
GROUP BY ALL
