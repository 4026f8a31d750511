log AS (
    SELECT *, timestamp_utc::DATE AS log_date, $complete AS complete
    FROM (
        SELECT * REPLACE (
            make_timestamp(epoch_us(timestamp_utc)) AS timestamp_utc,
            if(isfinite(air_temperature_c), air_temperature_c, NULL) AS air_temperature_c,
            if(isfinite(process_temperature_c), process_temperature_c, NULL)
                AS process_temperature_c,
            if(isfinite(torque_nm), torque_nm, NULL) AS torque_nm,
            if(isfinite(ml_failure_probability), ml_failure_probability, NULL)
                AS ml_failure_probability)
        FROM prediction_log)
)
