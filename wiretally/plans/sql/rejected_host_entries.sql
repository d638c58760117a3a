WITH entries AS (FROM host_entries)
SELECT address, hostname, reason FROM $checked_entries WHERE reason IS NOT NULL
