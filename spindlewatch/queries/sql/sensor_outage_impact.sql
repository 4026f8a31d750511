WITH RECURSIVE $readings,
outages AS (
    SELECT * REPLACE (
        if(sensor = 'air_temperature_c', 0, air_temperature_c) AS air_temperature_c,
        if(sensor = 'process_temperature_c', 0, process_temperature_c) AS process_temperature_c,
        if(sensor = 'rotational_speed_rpm', 0, rotational_speed_rpm) AS rotational_speed_rpm,
        if(sensor = 'torque_nm', 0, torque_nm) AS torque_nm,
        if(sensor = 'tool_wear_min', 0, tool_wear_min) AS tool_wear_min)
    FROM (
        SELECT *, unnest(['none', 'air_temperature_c', 'process_temperature_c',
            'rotational_speed_rpm', 'torque_nm', 'tool_wear_min']) AS sensor
        FROM unique_readings WHERE complete)
),
inputs AS (SELECT udi, machine_failure, sensor, 'current' AS model_name, $features AS x
    FROM outages),
$scored
SELECT b.sensor, count(*) AS readings,
    count(*) FILTER (a.probability > 0.5 AND b.probability <= 0.5) AS alerts_lost,
    count(*) FILTER (a.probability <= 0.5 AND b.probability > 0.5) AS alerts_gained,
    count(*) FILTER (a.probability > 0.5 AND b.probability <= 0.5 AND a.machine_failure = 1)
        AS failures_lost,
    avg(abs(a.probability - b.probability)) AS mean_abs_change
FROM scored a JOIN scored b USING (udi) WHERE a.sensor = 'none' AND b.sensor != 'none' GROUP BY ALL
