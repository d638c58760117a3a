-- `entries` with their stripped fields, and their range or else the `reason` why they have none.
WITH stripped AS (
    SELECT *,
        regexp_replace(address, '\A[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+\z', '', 'g') AS block,
        regexp_replace(hostname, '\A[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+\z', '', 'g') AS name,
        split_part(block, '/', 1) AS spelling,
        CASE WHEN contains(block, '/') THEN block[length(spelling) + 2:] ELSE '32' END AS suffix
    FROM entries
),
spellings AS (SELECT spelling FROM stripped UNION SELECT suffix FROM stripped),
numbers AS (FROM $with_numbers),
lengths AS (SELECT range::INTEGER AS bits, 1::BIGINT << (32 - range) AS size FROM range(33))
SELECT s.*,
    coalesce(written.bits, netmask.bits, hostmask.bits) AS prefix_len,
    base.number >> (32 - prefix_len) << (32 - prefix_len) AS start_int,
    start_int + (1::BIGINT << (32 - prefix_len)) - 1 AS end_int,
    format('{}.{}.{}.{}/{}', start_int >> 24, start_int >> 16 & 255, start_int >> 8 & 255,
        start_int & 255, prefix_len) AS cidr,
    CASE
        WHEN coalesce(block, '') = '' THEN 'no_address'
        WHEN coalesce(name, '') = '' THEN 'no_hostname'
        WHEN base.number IS NULL THEN 'bad_address'
        WHEN prefix_len IS NULL THEN 'bad_suffix'
    END AS reason
FROM stripped s
LEFT JOIN numbers base ON base.spelling = s.spelling
LEFT JOIN numbers mask ON mask.spelling = suffix
LEFT JOIN lengths written ON written.bits = try_cast(regexp_extract(suffix, '\A\d+\z') AS INTEGER)
LEFT JOIN lengths netmask ON mask.number = 4294967296 - netmask.size
LEFT JOIN lengths hostmask ON mask.number = hostmask.size - 1
