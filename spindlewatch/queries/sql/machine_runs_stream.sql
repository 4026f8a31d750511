WITH $readings,
marked AS (
    SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY fleet_machine_id ORDER BY event_ts)
        > INTERVAL 30 MINUTE AS opens_run
    FROM unique_readings WHERE fleet_machine_id IS NOT NULL AND event_ts IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens_run) OVER (PARTITION BY fleet_machine_id ORDER BY event_ts)
        AS run
    FROM marked
)
SELECT fleet_machine_id, min(event_ts) AS started_at, max(event_ts) AS ended_at,
    count(*) AS readings,
    count(*) FILTER (NOT complete) AS incomplete, count(*) FILTER (machine_failure = 1) AS failures,
    avg(torque_nm) AS mean_torque_nm, max(tool_wear_min) AS max_tool_wear_min
FROM numbered GROUP BY fleet_machine_id, run
