SELECT flow_day,
    CASE WHEN src_inside AND dst_inside THEN 'internal' WHEN src_inside THEN 'outbound'
        WHEN dst_inside THEN 'inbound' ELSE 'transit' END AS direction,
    application, count(*) AS flows, count(DISTINCT src) AS sources,
    sum(total_volume)::BIGINT AS total_volume
FROM $valid_flows
GROUP BY CUBE (flow_day, direction, application)
HAVING flows > 0
