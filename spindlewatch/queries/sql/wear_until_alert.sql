WITH RECURSIVE $log,
latest AS (
    SELECT * FROM log WHERE complete AND machine_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY $newest_first) = 1
),
inputs AS (
    SELECT *, 'current' AS model_name, $features AS x
    FROM (
        SELECT * REPLACE (tool_wear_min + added AS tool_wear_min)
        FROM (SELECT *, unnest(range(301))::INT AS added FROM latest))
),
$scored
SELECT machine_id, timestamp_utc, min(tool_wear_min) AS tool_wear_min,
    arg_min(probability, added) AS probability,
    min(added) FILTER (probability > 0.5) AS minutes_to_warning,
    min(added) FILTER (probability > 0.7) AS minutes_to_critical
FROM scored GROUP BY machine_id, timestamp_utc
