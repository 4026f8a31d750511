WITH $readings
SELECT udi, $feature_columns, machine_failure AS has_failed
FROM (SELECT *, $features AS x FROM readings)
