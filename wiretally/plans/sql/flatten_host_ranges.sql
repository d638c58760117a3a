WITH ranges AS (FROM $host_ranges),
borders AS (SELECT start_int AS border FROM ranges UNION SELECT end_int + 1 FROM ranges),
named AS (
    SELECT border, arg_max(range_name, prefix_len) AS hostname
    FROM borders LEFT JOIN ranges ON border BETWEEN start_int AND end_int
    GROUP BY border
),
changes AS (FROM named QUALIFY hostname IS DISTINCT FROM lag(hostname) OVER (ORDER BY border))
SELECT border AS start_int, lead(border) OVER (ORDER BY border) - 1 AS end_int, hostname
FROM changes
QUALIFY hostname IS NOT NULL
