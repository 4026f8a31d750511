WITH RECURSIVE $readings,
sourced AS (
    SELECT *,
        last_value(if(tool_wear_min IS NULL, NULL, udi) IGNORE NULLS) OVER so_far AS source_udi,
        last_value(tool_wear_min IGNORE NULLS) OVER so_far AS carried_wear_min
    FROM unique_readings WHERE fleet_machine_id IS NOT NULL AND event_ts IS NOT NULL
    WINDOW so_far AS (PARTITION BY fleet_machine_id ORDER BY event_ts, udi)
),
inputs AS (
    SELECT *, 'current' AS model_name, $features AS x
    FROM (
        SELECT * REPLACE (unnest([carried_wear_min, 0]) AS tool_wear_min),
            unnest([true, false]) AS carried
        FROM (FROM sourced WHERE tool_wear_min IS NULL))
),
$scored
SELECT udi, fleet_machine_id, source_udi, carried_wear_min,
    max(probability) FILTER (carried) AS carried_probability,
    max(probability) FILTER (NOT carried) AS zero_fill_probability
FROM scored GROUP BY ALL HAVING zero_fill_probability IS NOT NULL
