WITH contacts AS (
    SELECT *, count(*) OVER (PARTITION BY src) AS size
    FROM (SELECT DISTINCT src, src_int, dst FROM $valid_flows)
    QUALIFY size >= 10
)
SELECT a.src AS src_a, b.src AS src_b, count(*) AS shared_destinations,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM contacts a JOIN contacts b ON a.dst = b.dst AND a.src_int < b.src_int
GROUP BY a.src, b.src, a.size, b.size
HAVING jaccard >= 0.5
