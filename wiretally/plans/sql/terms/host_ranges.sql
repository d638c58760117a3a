-- The distinct ranges of the host list in force.
WITH entries AS (FROM host_entries)
SELECT cidr, start_int, end_int, prefix_len,
    min(name) AS range_name, count(*) AS entries, count(DISTINCT name) AS distinct_names
FROM $checked_entries
WHERE reason IS NULL
GROUP BY ALL
