WITH $log,
windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, timestamp_utc) - to_minutes(unnest([0, 15, 30, 45]))
        AS window_start
    FROM log WHERE machine_id IS NOT NULL
)
SELECT machine_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS predictions, count(*) FILTER (ml_failure_probability > 0.5) AS alerts,
    count(*) FILTER (ml_failure_probability > 0.7) AS criticals,
    avg(ml_failure_probability) AS mean_probability, max(ml_failure_probability) AS max_probability,
    max(torque_nm) AS max_torque_nm, max(tool_wear_min) AS max_tool_wear_min
FROM windowed GROUP BY machine_id, window_start
