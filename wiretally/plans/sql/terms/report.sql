-- The sorted report on `totals`, named by `hostnames` and `services`.
SELECT row_number() OVER (ORDER BY last_seen, dport, src, dst, application) AS row_no,
    src, dst, application, dport, total_volume, dst_to_src, src_to_dst,
    s.hostname AS src_hostname, d.hostname AS dst_hostname, app_name, last_seen,
    md5(src || '|' || dst || '|' || dport) AS unique_key
FROM totals
LEFT JOIN hostnames s ON s.address = src
LEFT JOIN hostnames d ON d.address = dst
LEFT JOIN services ON dest_address = dst AND dest_port = dport
