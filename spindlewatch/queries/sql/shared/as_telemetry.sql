event_ts AS timestamp_utc, fleet_machine_id AS machine_id, product_id, type,
air_temperature_c, process_temperature_c, rotational_speed_rpm,
round_even(torque_nm * 100, 0) / 100 AS torque_nm, tool_wear_min, machine_failure AS failure_target
