-- The valid flows that have a service.
SELECT f.*, app_name
FROM $valid_flows f JOIN service_map ON dest_address = dst AND dest_port = dport
