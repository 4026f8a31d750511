WITH $log
SELECT (row_number() OVER (ORDER BY $newest_first))::INT AS position,
    timestamp_utc, machine_id, ml_failure_probability, air_temperature_c, process_temperature_c,
    ($features)[3] AS temperature_differential_c, rotational_speed_rpm, torque_nm, tool_wear_min,
    $alert_reason AS alert_reason
FROM log QUALIFY position <= 100
