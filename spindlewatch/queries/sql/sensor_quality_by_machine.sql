WITH $readings,
listed AS (
    SELECT fleet_machine_id,
        [air_temperature_k, process_temperature_k, rotational_speed_rpm, torque_nm, tool_wear_min]
            AS sensors
    FROM unique_readings
),
measurements AS (
    SELECT fleet_machine_id, list_count(sensors) AS present, unnest(sensors) AS value,
        unnest(['air_temperature_k', 'process_temperature_k', 'rotational_speed_rpm', 'torque_nm',
            'tool_wear_min']) AS sensor
    FROM listed
)
SELECT fleet_machine_id, sensor, count(*) AS readings, count(*) - count(value) AS missing,
    count(*) FILTER (value IS NULL AND present = 4) AS sole_cause,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
    stddev_samp(value) AS stddev_value
FROM measurements GROUP BY ALL
