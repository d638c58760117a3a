WITH RECURSIVE calls AS (SELECT DISTINCT src, src_int, dst FROM $service_flows WHERE src <> dst),
reach AS (
    FROM calls WHERE src IN (SELECT dst FROM calls)
    UNION SELECT r.src, r.src_int, c.dst FROM reach r JOIN calls c ON c.src = r.dst
)
SELECT there.dst AS address, arg_min(there.src, there.src_int) AS group_address,
    count(*) AS group_size
FROM reach there JOIN reach back ON back.src = there.dst AND back.dst = there.src
GROUP BY there.dst
