-- `spellings` with the `number` of the IPv4 address in `spelling`, or null.
SELECT * EXCLUDE (octets),
    CASE WHEN len(octets) = 4 AND list_count(octets) = 4 AND array_to_string(octets, '.') = spelling
        THEN ((octets[1]::BIGINT * 256 + octets[2]) * 256 + octets[3]) * 256 + octets[4]
    END AS number
FROM (
    SELECT *, [try_cast(part AS UTINYINT) FOR part IN string_split(spelling, '.')] AS octets
    FROM spellings
)
