SELECT DISTINCT src, dst, start_ts, src_int, src_inside, dst_inside
FROM $valid_flows
WHERE dport IN (22, 3389) AND dst_to_src > 0
