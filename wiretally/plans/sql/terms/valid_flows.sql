WITH records AS (FROM flow_records) FROM $typed_flows
