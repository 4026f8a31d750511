[
    round_even(air_temperature_c * 100, 0) / 100,
    round_even(process_temperature_c * 100, 0) / 100,
    round_even((round_even(process_temperature_c * 100, 0) / 100
        - round_even(air_temperature_c * 100, 0) / 100) * 100, 0) / 100,
    rotational_speed_rpm,
    torque_nm,
    tool_wear_min,
    if(rotational_speed_rpm > 2500, 1, 0),
    if(tool_wear_min >= 200, 1, 0)
]::DOUBLE[]
