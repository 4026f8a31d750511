WITH $csv_readings
SELECT * EXCLUDE (file_id, landed_at, line_no) FROM csv_readings
