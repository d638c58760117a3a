WITH gaps AS (
    SELECT *, date_diff('minute', lag(start_ts) OVER in_time, start_ts) AS gap
    FROM (SELECT DISTINCT src, dst, dport, start_ts FROM $valid_flows)
    WINDOW in_time AS (PARTITION BY src, dst, dport ORDER BY start_ts)
),
periods AS (
    SELECT src, dst, dport, first(gap ORDER BY n DESC, gap) AS period_minutes
    FROM (SELECT src, dst, dport, gap, count(gap) AS n FROM gaps GROUP BY ALL)
    GROUP BY ALL
)
SELECT src, dst, dport, count(*) AS sightings, period_minutes,
    count(*) FILTER (abs(gap - period_minutes) <= 15) AS regular_gaps,
    min(start_ts) AS first_ts, max(start_ts) AS last_ts
FROM gaps JOIN periods USING (src, dst, dport)
GROUP BY src, dst, dport, period_minutes
HAVING sightings >= 12 AND period_minutes >= 60 AND 5 * regular_gaps >= 4 * (sightings - 1)
