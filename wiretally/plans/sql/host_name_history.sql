WITH named AS (
    SELECT cidr, edition, file_id, valid_from, valid_to, min(range_name) AS range_name
    FROM $edition_entries
    GROUP BY ALL
),
runs AS (
    SELECT *, edition - row_number() OVER (PARTITION BY cidr, range_name ORDER BY edition) AS run
    FROM named
)
SELECT cidr, arg_min(file_id, edition) AS from_file_id, range_name, min(valid_from) AS valid_from,
    last(valid_to ORDER BY edition) AS valid_to
FROM runs
GROUP BY cidr, range_name, run
