WITH RECURSIVE $readings,
inputs AS (SELECT udi, $features AS x FROM unique_readings),
nodes AS (
    FROM model_nodes LEFT JOIN model_defaults USING (model_name, tree_no, node_no)
    WHERE model_name = 'current'
),
walk AS (
    SELECT udi, x, tree_no, node_no FROM inputs, nodes WHERE node_no = 0
    UNION ALL
    SELECT udi, x, tree_no,
        if(coalesce(x[feature_index + 1] <= threshold, default_left), left_no, right_no)
    FROM walk JOIN nodes USING (tree_no, node_no) WHERE feature_index >= 0
),
scored AS (
    SELECT udi, sum(leaf_value) AS margin, 1 / (1 + exp(-sum(leaf_value))) AS probability
    FROM walk JOIN nodes USING (tree_no, node_no) GROUP BY udi
)
SELECT udi, (5 - list_count([x[1], x[2], x[4], x[5], x[6]]))::INT AS missing_sensors, margin,
    $prediction
FROM inputs JOIN scored USING (udi)
