WITH counted AS (SELECT *, count(*) OVER (PARTITION BY application, dport) AS n FROM $valid_flows),
marked AS (
    SELECT *,
        first(dport) OVER (PARTITION BY application ORDER BY n DESC, dport) AS usual_port,
        first(application) OVER (PARTITION BY dport ORDER BY n DESC, application) AS port_owner
    FROM counted
)
SELECT application, usual_port, count(*) AS flows, count(DISTINCT dport) AS ports,
    count(*) FILTER (dport <> usual_port) AS off_port_flows,
    count(DISTINCT dst) FILTER (dport <> usual_port) AS off_port_destinations,
    count(*) FILTER (port_owner <> application) AS foreign_port_flows
FROM marked
GROUP BY ALL
