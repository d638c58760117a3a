SELECT * FROM $stored_report
