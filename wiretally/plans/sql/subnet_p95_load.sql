WITH busy AS (
    SELECT src_cidr AS cidr, src_inside, time_bucket(INTERVAL 15 MINUTES, start_ts) AS slot,
        sum(total_volume)::BIGINT AS volume
    FROM $valid_flows
    GROUP BY ALL
),
grid AS (
    SELECT cidr, unnest((SELECT list(DISTINCT slot) FROM busy)) AS slot
    FROM (SELECT DISTINCT cidr FROM busy WHERE src_inside)
)
SELECT cidr, count(volume) AS active_slots,
    list_sort(list(coalesce(volume, 0)))[(95 * count(*) + 99) // 100] AS p95_volume,
    max(coalesce(volume, 0)) AS peak_volume,
    first(slot ORDER BY coalesce(volume, 0) DESC, slot) AS peak_slot
FROM grid LEFT JOIN busy USING (cidr, slot)
GROUP BY cidr
