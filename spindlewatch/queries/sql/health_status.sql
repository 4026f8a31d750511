WITH $log, $shown_log
SELECT machine_id, air_temperature_c, process_temperature_c, rotational_speed_rpm, torque_nm,
    tool_wear_min, timestamp_utc, probability, imputed, status, severity, alert, alert_reason
FROM shown_log
