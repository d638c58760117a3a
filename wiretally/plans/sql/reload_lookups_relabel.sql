WITH ranges AS (
    SELECT start_int, end_int, prefix_len, range_name FROM $edition_entries WHERE valid_to IS NULL
    UNION ALL
    SELECT start_int, end_int, prefix_len, range_name
    FROM $host_ranges
    WHERE NOT EXISTS (FROM $editions WHERE kind = 'hosts')
),
spellings AS (SELECT DISTINCT unnest([src, dst]) AS spelling FROM stored_totals),
totals AS (FROM stored_totals),
hostnames AS (FROM $named_spellings),
services AS (FROM $reloaded_services)
SELECT src, dst, application, dport, o.total_volume,
    o.src_hostname AS old_src_hostname, n.src_hostname AS new_src_hostname,
    o.dst_hostname AS old_dst_hostname, n.dst_hostname AS new_dst_hostname,
    o.app_name AS old_app_name, n.app_name AS new_app_name
FROM $stored_report o JOIN $report n USING (src, dst, application, dport)
WHERE o.src_hostname IS DISTINCT FROM n.src_hostname
    OR o.dst_hostname IS DISTINCT FROM n.dst_hostname
    OR o.app_name IS DISTINCT FROM n.app_name
