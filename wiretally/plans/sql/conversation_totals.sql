SELECT if(forward, src, dst) AS address_a, if(forward, dst, src) AS address_b,
    count(*) FILTER (forward) AS flows_a_to_b, count(*) FILTER (NOT forward) AS flows_b_to_a,
    sum(if(forward, src_to_dst, dst_to_src))::BIGINT AS volume_a_to_b,
    sum(if(forward, dst_to_src, src_to_dst))::BIGINT AS volume_b_to_a,
    sum(total_volume)::BIGINT AS total_volume
FROM (SELECT *, src_int <= dst_int AS forward FROM $valid_flows)
GROUP BY ALL
