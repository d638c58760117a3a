SELECT * FROM $range_matches
