WITH taken AS (FROM $new_captures),
traffic AS (
    SELECT src, dst, application, dport, total_volume, dst_to_src, src_to_dst, false AS is_new
    FROM stored_totals
    UNION ALL
    SELECT src, dst, application, dport, total_volume, dst_to_src, src_to_dst, true
    FROM $valid_flows JOIN taken USING (file_name)
)
SELECT stage,
    (SELECT count(*) FROM stored_ledger) + if(imported, (SELECT count(*) FROM taken), 0)
        AS ledger_files,
    count(DISTINCT (src, dst, application, dport)) FILTER (src IS NOT NULL) AS flow_keys,
    coalesce(sum(total_volume), 0)::BIGINT AS total_volume,
    coalesce(sum(dst_to_src), 0)::BIGINT AS dst_to_src,
    coalesce(sum(src_to_dst), 0)::BIGINT AS src_to_dst
FROM (VALUES ('stopped', false), ('restarted', true), ('repeated', true)) stages(stage, imported)
LEFT JOIN traffic ON imported OR NOT is_new
GROUP BY stage, imported
