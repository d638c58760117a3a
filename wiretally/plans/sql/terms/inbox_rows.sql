-- The rows of every delivery, and one row that is not `present` for a delivery without any.
WITH csv_files AS (FROM inbox_files), csv_lines AS (FROM inbox_lines)
SELECT file_id, file_path AS file_name, arrived_at, overlong, fields IS NOT NULL AS present,
    nullif(array_to_string([t FOR t IN wanted IF NOT list_contains(titles, t)], ','), '')
        AS missing_titles,
    fields[list_position(titles, wanted[1])] AS src,
    fields[list_position(titles, wanted[2])] AS dst,
    fields[list_position(titles, wanted[3])] AS application,
    fields[list_position(titles, wanted[4])] AS dport,
    fields[list_position(titles, wanted[5])] AS total_volume,
    fields[list_position(titles, wanted[6])] AS dst_to_src,
    fields[list_position(titles, wanted[7])] AS src_to_dst
FROM (
    SELECT *, ['Source Address', 'Destination Address', 'Application', 'Destination Port',
        'Total Volume', 'Dest to Src Volume', 'Src to Dest Volume'] AS wanted
    FROM $csv_cells
)
