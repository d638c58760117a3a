WITH records AS (FROM $inbox_rows) FROM $typed_flows
