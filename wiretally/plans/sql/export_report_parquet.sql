SELECT * FROM $captured_report
