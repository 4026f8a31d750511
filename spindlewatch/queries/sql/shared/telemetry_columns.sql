timestamp_utc, machine_id, product_id, type, air_temperature_c, process_temperature_c,
rotational_speed_rpm, torque_nm, tool_wear_min, failure_target
