-- The rows of every lookup file, and one row that is not `present` for a file without any.
WITH csv_files AS (FROM lookup_files WHERE kind IN ('hosts', 'services')),
csv_lines AS (FROM lookup_lines),
placed AS (
    SELECT *,
        list_reverse([
            lower(regexp_replace(t, '\A[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+\z', '', 'g')) FOR t IN titles
        ]) AS backwards,
        [
            len(titles) + 1 - list_position(backwards, t)
            FOR t IN ['address', 'hostname', 'destination address', 'appname', 'destination port',
                'destintation port']
        ] AS place,
        coalesce(place[5], place[6]) AS port_place
    FROM $csv_cells
)
SELECT file_id, kind, arrived_at, overlong, fields IS NOT NULL AS present,
    if(kind = 'hosts', place[1] + place[2], place[3] + place[4] + port_place) IS NOT NULL AS titled,
    fields[place[1]] AS address,
    fields[place[2]] AS hostname,
    fields[place[3]] AS dest_address,
    fields[place[4]] AS app_name,
    try_cast(regexp_extract(fields[port_place], '\A[+-]?[0-9]+\z') AS BIGINT) AS dest_port,
    kind = 'services' AND (dest_address || app_name || dest_port) IS NOT NULL AS complete
FROM placed
