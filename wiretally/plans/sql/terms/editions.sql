-- The loadable lookup files of each kind, in arrival order.
SELECT file_id, kind, row_number() OVER arrival AS edition, arrived_at AS valid_from,
    lead(arrived_at) OVER arrival AS valid_to
FROM $lookup_outcomes
WHERE outcome = 'loadable'
WINDOW arrival AS (PARTITION BY kind ORDER BY arrived_at, file_id)
