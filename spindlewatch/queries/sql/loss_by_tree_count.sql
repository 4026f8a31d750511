WITH RECURSIVE $readings,
inputs AS (
    SELECT machine_failure AS label, if(machine_failure = 1, 15, 1) AS weight, $features AS x,
        unnest((SELECT list(DISTINCT model_name) FROM model_nodes)) AS model_name
    FROM unique_readings WHERE complete AND labelled
),
$scored,
stages AS (
    SELECT point, tree_no + 1 AS trees,
        1 / (1 + exp(-sum(leaf_value) OVER (PARTITION BY point ORDER BY tree_no))) AS p
    FROM outcomes WHERE failed_tests = 0
)
SELECT model_name, trees, avg(-ln(if(label = 1, p, 1 - p))) AS log_loss,
    sum(-weight * ln(if(label = 1, p, 1 - p))) / sum(weight) AS weighted_log_loss,
    count(*) FILTER (label = 0 AND p > 0.5) AS false_alarms,
    count(*) FILTER (label = 1 AND p <= 0.5) AS missed_failures,
    row_number() OVER (PARTITION BY model_name ORDER BY weighted_log_loss, trees) = 1 AS is_best
FROM inputs JOIN points USING (model_name, x) JOIN stages USING (point) GROUP BY model_name, trees
