WITH RECURSIVE $readings,
inputs AS (
    SELECT machine_failure AS label, $features AS x,
        unnest((SELECT list(DISTINCT model_name) FROM model_nodes)) AS model_name
    FROM unique_readings WHERE complete AND labelled
),
$scored
SELECT model_name, least(floor(10 * probability), 9)::INT AS bin, count(*) AS readings,
    count(*) FILTER (label = 1) AS failures, avg(probability) AS mean_probability,
    avg(label) AS failure_rate, avg((probability - label) ** 2) AS brier_score
FROM scored GROUP BY ALL
