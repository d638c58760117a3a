-- The complete rows of the last loadable services file.
SELECT dest_address, try_cast(dest_port AS INTEGER) AS dest_port, app_name
FROM $lookup_rows JOIN $editions USING (file_id)
WHERE complete AND valid_to IS NULL
