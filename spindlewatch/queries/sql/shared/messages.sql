message_values AS (
    SELECT message_id, published_at,
        if(json_type(body, 'timestamp_utc') = 'VARCHAR', body ->> 'timestamp_utc', NULL)
            AS time_text,
        [if(json_type(body, key) = 'VARCHAR', body ->> key, NULL)
            FOR key IN ['product_id', 'type']] AS texts,
        [if(json_type(body, key) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                AND isfinite(try_cast(body ->> key AS DOUBLE)), try_cast(body ->> key AS DOUBLE),
                NULL)
            FOR key IN [
                'machine_id', 'air_temperature_c', 'process_temperature_c', 'rotational_speed_rpm',
                'torque_nm', 'tool_wear_min', 'failure_target', 'ml_failure_probability',
                'ml_prediction_lead']] AS numbers
    FROM (
        SELECT DISTINCT message_id, published_at, if(json_valid(payload), payload, '{}') AS body
        FROM telemetry_messages)
),
well_formed AS (
    SELECT message_id,
        $valid_time AS timestamp_utc,
        try_cast(trunc(numbers[1]) AS BIGINT) AS machine_id,
        texts[1] AS product_id,
        texts[2] AS type,
        numbers[2] AS air_temperature_c,
        numbers[3] AS process_temperature_c,
        try_cast(trunc(numbers[4]) AS BIGINT) AS rotational_speed_rpm,
        numbers[5] AS torque_nm,
        try_cast(trunc(numbers[6]) AS BIGINT) AS tool_wear_min,
        try_cast(trunc(numbers[7]) AS INT) AS failure_target,
        numbers[8] AS ml_failure_probability,
        try_cast(trunc(numbers[9]) AS INT) AS ml_prediction_lead
    FROM message_values WHERE timestamp_utc IS NOT NULL AND machine_id IS NOT NULL
),
messages AS (
    SELECT message_id, make_timestamp(epoch_us(published_at)) AS published_at,
        CASE WHEN machine_id IS NULL THEN 'malformed'
            WHEN ml_failure_probability IS NULL THEN 'unscored' ELSE 'scored' END AS kind,
        $log_columns
    FROM message_values LEFT JOIN well_formed USING (message_id)
)
