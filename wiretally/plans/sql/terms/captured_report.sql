WITH flows AS (FROM $valid_flows),
totals AS (FROM $flow_totals),
hostnames AS (FROM $hostnames),
services AS (FROM service_map)
FROM $report
