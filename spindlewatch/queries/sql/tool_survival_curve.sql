WITH $readings,
marked AS (
    SELECT *, tool_wear_min < lag(tool_wear_min) OVER (
        PARTITION BY fleet_machine_id ORDER BY event_ts, udi) AS changed
    FROM unique_readings
    WHERE fleet_machine_id IS NOT NULL AND event_ts IS NOT NULL AND tool_wear_min IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (
        PARTITION BY fleet_machine_id ORDER BY event_ts, udi) AS tool
    FROM marked
),
lives AS (
    SELECT first(tool_wear_min ORDER BY event_ts, udi) AS entered,
        first(tool_wear_min ORDER BY event_ts, udi) FILTER (machine_failure = 1) AS failed_at,
        last(tool_wear_min ORDER BY event_ts, udi) AS last_wear
    FROM numbered GROUP BY fleet_machine_id, tool
),
ends AS (
    SELECT wear AS tool_wear_min, count(*) AS at_risk, count(*) FILTER (failed_at = wear) AS failed,
        count(*) FILTER (failed_at IS NULL AND last_wear = wear) AS censored
    FROM (SELECT DISTINCT coalesce(failed_at, last_wear) AS wear FROM lives)
    JOIN lives ON wear BETWEEN entered AND coalesce(failed_at, last_wear)
    GROUP BY wear
)
SELECT *, product(1 - failed / at_risk) OVER (ORDER BY tool_wear_min) AS survival FROM ends
