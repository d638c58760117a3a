SELECT * EXCLUDE (row_no) FROM $captured_report
