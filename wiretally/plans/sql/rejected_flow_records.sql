WITH records AS (FROM flow_records)
SELECT file_name, src, dst, application, dport, total_volume, dst_to_src, src_to_dst, reason
FROM $checked_records
WHERE reason IS NOT NULL
