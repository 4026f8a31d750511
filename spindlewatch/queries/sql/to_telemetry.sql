WITH $readings
SELECT $as_telemetry FROM readings
