WITH entries AS (FROM $lookup_rows)
SELECT file_id, kind, arrived_at,
    CASE
        WHEN NOT titled THEN 'missing_columns'
        WHEN bool_or(overlong) THEN 'overlong_line'
        WHEN bool_or(complete AND try_cast(dest_port AS INTEGER) IS NULL) THEN 'wide_port'
        WHEN count(*) FILTER (complete)
            > count(DISTINCT (dest_address, dest_port)) FILTER (complete) THEN 'repeated_key'
        ELSE 'loadable'
    END AS outcome,
    count(*) FILTER (present) AS raw_rows,
    count(*) FILTER (if(kind = 'hosts', reason IS NULL, complete)) AS good_rows
FROM $checked_entries
GROUP BY file_id, kind, arrived_at, titled
