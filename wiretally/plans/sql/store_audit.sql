WITH names AS (
    SELECT 'TAP_' || last_seen || '.csv' AS file_name FROM stored_totals
    UNION SELECT basename FROM stored_ledger
),
spellings AS (
    SELECT unnest([src, dst]) AS spelling FROM stored_totals
    UNION SELECT dest_address FROM service_map
),
addresses AS (SELECT spelling FROM $with_numbers WHERE number IS NOT NULL),
passes AS (
    SELECT 'totals' AS table_name, count(*) AS rows_checked, MAP {
        'key_is_unique': count(DISTINCT (src, dst, application, dport)),
        'addresses_are_ipv4': count(*) FILTER (src IN (FROM addresses) AND dst IN (FROM addresses)),
        'last_seen_is_in_ledger':
            count(*) FILTER (last_seen IN (SELECT file_token FROM stored_ledger)),
        'last_seen_ts_ends_window': count(*) FILTER (last_seen_ts = end_ts)
    } AS passed
    FROM stored_totals JOIN $with_windows ON file_name = 'TAP_' || last_seen || '.csv'
    UNION ALL
    SELECT 'ledger', count(*), MAP {
        'key_is_unique': count(DISTINCT l.file_token),
        'name_has_token': count(*) FILTER (l.file_token = w.file_token)
    }
    FROM stored_ledger l JOIN $with_windows w ON file_name = basename
    UNION ALL
    SELECT 'services', count(*), MAP {
        'key_is_unique': count(DISTINCT (dest_address, dest_port)),
        'address_is_ipv4': count(*) FILTER (dest_address IN (FROM addresses))
    }
    FROM service_map
)
SELECT table_name, unnest(map_keys(passed)) AS rule,
    rows_checked - unnest(map_values(passed)) AS violations, rows_checked
FROM passes
