WITH $csv_readings
SELECT * EXCLUDE (landed_at, line_no) FROM csv_readings
