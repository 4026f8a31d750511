-- Readings with null for missing numbers, and with their temperatures also in Celsius.
readings AS (
    SELECT *,
        round_even((air_temperature_k - 273.15) * 100, 0) / 100 AS air_temperature_c,
        round_even((process_temperature_k - 273.15) * 100, 0) / 100 AS process_temperature_c,
        $complete AS complete,
        coalesce(machine_failure IN (0, 1), false) AS labelled
    FROM (
        SELECT * REPLACE (
            if(isfinite(air_temperature_k), air_temperature_k, NULL) AS air_temperature_k,
            if(isfinite(process_temperature_k), process_temperature_k, NULL)
                AS process_temperature_k,
            if(isfinite(torque_nm), torque_nm, NULL) AS torque_nm,
            make_timestamp(epoch_us(event_ts)) AS event_ts)
        FROM sensor_readings)
),
unique_readings AS (SELECT DISTINCT * FROM readings)
