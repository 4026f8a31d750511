WITH RECURSIVE $readings,
inputs AS (
    SELECT tool_wear_min, 'current' AS model_name, $features AS x
    FROM (
        SELECT * REPLACE (unnest(range(0, 261, 20)) AS tool_wear_min)
        FROM unique_readings WHERE complete)
),
$scored
SELECT tool_wear_min, count(*) AS readings, avg(probability) AS mean_probability,
    count(*) FILTER (probability > 0.5) AS above_warning,
    count(*) FILTER (probability > 0.7) AS above_critical
FROM scored GROUP BY ALL
