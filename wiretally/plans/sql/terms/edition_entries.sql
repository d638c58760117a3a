-- The usable entries of every loadable hosts file.
WITH entries AS (FROM $lookup_rows WHERE kind = 'hosts')
SELECT e.*, block, name AS range_name, cidr, start_int, end_int, prefix_len
FROM $checked_entries JOIN $editions e USING (file_id)
WHERE reason IS NULL
