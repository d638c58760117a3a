SELECT file_id, kind, outcome, raw_rows,
    CASE WHEN outcome = 'loadable' THEN good_rows END AS loaded_rows,
    raw_rows - loaded_rows AS dropped_rows
FROM $lookup_outcomes
