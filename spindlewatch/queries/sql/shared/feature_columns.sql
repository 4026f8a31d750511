x[1] AS air_temperature_c, x[2] AS process_temperature_c, x[3] AS temperature_differential_c,
rotational_speed_rpm, torque_nm, tool_wear_min,
x[7] AS is_high_speed_anomalous, x[8] AS is_critical_wear_risk
