-- The hostname by `ranges` of each address in `spellings` that has one.
SELECT spelling AS address, first(range_name ORDER BY prefix_len DESC, range_name) AS hostname
FROM $with_numbers JOIN ranges ON number BETWEEN start_int AND end_int
GROUP BY spelling
