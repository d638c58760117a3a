WITH logins AS (FROM $logins)
SELECT a.src AS origin, a.dst AS relay, b.dst AS target, count(*) AS login_pairs,
    min(a.start_ts) AS first_ts,
    min(date_diff('minute', a.start_ts, b.start_ts))::INTEGER AS min_lag_minutes
FROM logins a
JOIN logins b ON b.src = a.dst AND b.start_ts BETWEEN a.start_ts AND a.start_ts + INTERVAL 1 HOUR
WHERE a.src <> a.dst AND b.src <> b.dst AND a.src <> b.dst
GROUP BY ALL
