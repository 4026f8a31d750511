WITH RECURSIVE $readings,
inputs AS (
    SELECT machine_failure AS label, $features AS x,
        unnest((SELECT list(DISTINCT model_name) FROM model_nodes)) AS model_name
    FROM readings WHERE complete AND labelled
),
$scored,
ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY margin)
        + (count(*) OVER (PARTITION BY model_name, margin) - 1) / 2 AS mean_rank
    FROM scored
)
SELECT model_name, count(*) FILTER (label = 1) AS failures, count(*) FILTER (label = 0) AS normals,
    round_even((sum(mean_rank * label) - failures * (failures + 1) / 2)
        / nullif(failures * normals, 0) * 10000, 0) / 10000 AS roc_auc
FROM base_values LEFT JOIN ranked USING (model_name) GROUP BY model_name
