-- The hostnames of all captured and stored addresses.
WITH ranges AS (FROM $host_ranges),
spellings AS (
    SELECT unnest([src, dst]) AS spelling FROM flow_records
    UNION SELECT unnest([src, dst]) FROM stored_totals
)
FROM $named_spellings
