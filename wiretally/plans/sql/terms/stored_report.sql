WITH totals AS (FROM stored_totals), hostnames AS (FROM $hostnames), services AS (FROM service_map)
FROM $report
