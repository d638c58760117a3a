SELECT file_name, file_token, start_ts, end_ts,
    row_number() OVER (ORDER BY start_ts, file_name) AS import_order,
    (SELECT count(*) FROM flow_records r WHERE r.file_name = c.file_name) AS raw_rows,
    coalesce(file_token < (SELECT max(file_token) FROM stored_ledger), false) AS is_backfill
FROM $listed_captures c
WHERE file_token NOT IN (SELECT file_token FROM stored_ledger)
