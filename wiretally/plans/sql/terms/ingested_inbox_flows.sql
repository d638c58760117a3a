FROM $inbox_flows
WHERE file_id IN (
    SELECT arg_min(file_id, file_name)
    FROM $deliveries
    WHERE is_current AND fault IS NULL
    GROUP BY file_token
)
