WITH RECURSIVE logins AS (FROM $logins WHERE dst_inside),
chained AS (
    FROM logins WHERE NOT src_inside
    UNION SELECT b.* FROM chained a JOIN logins b ON b.src = a.dst AND b.start_ts >= a.start_ts
)
SELECT dst AS address, min(start_ts) AS reached_ts,
    first(src ORDER BY start_ts, src_int) FILTER (src <> dst) AS via_address
FROM chained
GROUP BY dst
