(air_temperature_c IS NOT NULL AND process_temperature_c IS NOT NULL
    AND rotational_speed_rpm IS NOT NULL AND torque_nm IS NOT NULL AND tool_wear_min IS NOT NULL)
