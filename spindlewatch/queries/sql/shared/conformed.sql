conformed AS (
    SELECT write_id, attempt, row_no, $valid_time AS timestamp_utc, machine_id, product_id, type,
        if(isfinite(air_temperature_c), air_temperature_c, NULL) AS air_temperature_c,
        if(isfinite(process_temperature_c), process_temperature_c, NULL) AS process_temperature_c,
        try_cast(trunc(rotational_speed_rpm) AS BIGINT) AS rotational_speed_rpm,
        if(isfinite(torque_nm), torque_nm, NULL) AS torque_nm,
        try_cast(trunc(tool_wear_min) AS BIGINT) AS tool_wear_min,
        failure_target,
        if(isfinite(ml_failure_probability),
            round_even(ml_failure_probability * 10000, 0) / 10000, NULL) AS ml_failure_probability,
        ml_prediction_lead
    FROM (SELECT * RENAME (timestamp_utc AS time_text) FROM log_inserts)
)
