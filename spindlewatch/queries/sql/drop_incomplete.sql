WITH $readings
SELECT * EXCLUDE (air_temperature_c, process_temperature_c, complete, labelled)
FROM readings WHERE complete
