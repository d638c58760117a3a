FROM $latest_services
UNION ALL FROM service_map WHERE NOT EXISTS (FROM $editions WHERE kind = 'services')
