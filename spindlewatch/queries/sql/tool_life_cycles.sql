WITH $readings,
marked AS (
    SELECT *, tool_wear_min < lag(tool_wear_min) OVER (
        PARTITION BY fleet_machine_id ORDER BY event_ts, udi) AS changed
    FROM unique_readings
    WHERE fleet_machine_id IS NOT NULL AND event_ts IS NOT NULL AND tool_wear_min IS NOT NULL
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (changed) OVER (
        PARTITION BY fleet_machine_id ORDER BY event_ts, udi) AS cycle_no
    FROM marked
)
SELECT fleet_machine_id, cycle_no, min(event_ts) AS started_at, max(event_ts) AS ended_at,
    count(*) AS readings, count(*) FILTER (machine_failure = 1) AS failures,
    max(tool_wear_min) AS max_wear_min, min(event_ts) FILTER (tool_wear_min >= 200) AS critical_at,
    cycle_no < max(cycle_no) OVER (PARTITION BY fleet_machine_id) AS replaced
FROM numbered GROUP BY fleet_machine_id, cycle_no
