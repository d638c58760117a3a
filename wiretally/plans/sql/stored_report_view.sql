WITH totals AS (FROM $merged_totals), hostnames AS (FROM $hostnames), services AS (FROM service_map)
SELECT stage, * EXCLUDE (stage, row_no) REPLACE (
    if(stage = 'opened', NULL, src_hostname) AS src_hostname,
    if(stage = 'opened', NULL, dst_hostname) AS dst_hostname,
    if(stage = 'services', app_name, NULL) AS app_name
)
FROM (SELECT unnest(['opened', 'hosts', 'services']) AS stage, * FROM $stored_report)
UNION ALL
SELECT 'imported', * EXCLUDE (row_no) FROM $report
