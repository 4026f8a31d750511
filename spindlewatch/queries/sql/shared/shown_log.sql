-- Log rows as a dashboard shows them, with their age in the whole log and on their machine.
shown_log AS (
    SELECT *, $status AS status, $alert_reason AS alert_reason,
        CASE WHEN probability > 0.7 THEN 'danger'
            WHEN probability > 0.5 THEN 'warning' ELSE 'success' END AS severity,
        if(probability > 0.5, printf('Probability: %.2f', probability), 'System Stable') AS alert
    FROM (
        SELECT * REPLACE (
                coalesce(air_temperature_c, 0) AS air_temperature_c,
                coalesce(process_temperature_c, 0) AS process_temperature_c,
                coalesce(rotational_speed_rpm, 0) AS rotational_speed_rpm,
                coalesce(torque_nm, 0) AS torque_nm,
                coalesce(tool_wear_min, 0) AS tool_wear_min),
            coalesce(ml_failure_probability, 0) AS probability,
            NOT complete OR ml_failure_probability IS NULL AS imputed
        FROM (
            SELECT *,
                row_number() OVER (ORDER BY $newest_first) AS age,
                row_number() OVER (PARTITION BY machine_id ORDER BY $newest_first) AS machine_age
            FROM log))
)
