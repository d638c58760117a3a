-- `records` with their window, address numbers and the `reason` if they are no valid flow.
WITH names AS (FROM records),
spellings AS (SELECT src AS spelling FROM records UNION SELECT dst FROM records),
numbers AS (FROM $with_numbers)
SELECT r.*, s.number AS src_int, d.number AS dst_int,
    CASE
        WHEN file_token IS NULL THEN 'bad_file_name'
        WHEN '' IN (coalesce(src, ''), coalesce(dst, ''), coalesce(application, ''))
            THEN 'missing_text'
        WHEN len([
            n FOR n IN [dport, total_volume, dst_to_src, src_to_dst]
            IF regexp_full_match(n, '[+-]?[0-9]+') AND try_cast(n AS BIGINT) IS NOT NULL
        ]) < 4 THEN 'bad_number'
        WHEN s.number IS NULL OR d.number IS NULL THEN 'bad_address'
        WHEN try_cast(dport AS INTEGER) IS NULL THEN 'wide_port'
    END AS reason
FROM $with_windows r
LEFT JOIN numbers s ON s.spelling = src
LEFT JOIN numbers d ON d.spelling = dst
