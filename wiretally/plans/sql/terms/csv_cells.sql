-- The `titles` of each of `csv_files` and the `fields` of each of its non-empty `csv_lines`.
-- A file without lines has one row, with null fields.
WITH texts AS (
    SELECT file_id, true AS is_header, regexp_replace(header_text, '\A\x{FEFF}', '') AS text
    FROM csv_files
    UNION ALL SELECT file_id, false, line_text FROM csv_lines WHERE line_text <> ''
),
cells AS (
    SELECT file_id, is_header, [
        nullif(CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
        FOR cell IN regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] AS cells
    FROM texts
)
SELECT f.*, coalesce(h.cells, []) AS titles, l.cells AS fields,
    coalesce(len(fields) > len(titles), false) AS overlong
FROM csv_files f
JOIN cells h ON h.file_id = f.file_id AND h.is_header
LEFT JOIN cells l ON l.file_id = f.file_id AND NOT l.is_header
