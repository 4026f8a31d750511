WITH $readings,
used AS (FROM unique_readings WHERE complete AND labelled)
SELECT 10 * floor(torque_nm / 10) AS torque_from,
    (25 * floor(tool_wear_min / 25))::BIGINT AS wear_from,
    rotational_speed_rpm > 2500 AS high_speed,
    count(*) AS readings, count(*) FILTER (machine_failure = 1) AS failures,
    avg(machine_failure) AS failure_rate,
    failure_rate / (SELECT nullif(avg(machine_failure), 0) FROM used) AS lift
FROM used GROUP BY 1, 2, 3
