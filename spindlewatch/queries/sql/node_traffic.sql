WITH RECURSIVE $readings,
nodes AS (FROM model_nodes WHERE model_name = 'current'),
visits AS (
    SELECT machine_failure AS label, $features AS x,
        unnest((SELECT list(DISTINCT tree_no) FROM nodes)) AS tree_no, 0 AS node_no
    FROM unique_readings WHERE complete AND labelled
    UNION ALL
    SELECT label, x, tree_no, if(x[feature_index + 1] <= threshold, left_no, right_no)
    FROM visits JOIN nodes USING (tree_no, node_no) WHERE feature_index >= 0
),
counts AS (
    SELECT tree_no, node_no, cover, count(label) AS readings,
        count(*) FILTER (label = 1) AS failures,
        readings + 14 * failures AS new_cover
    FROM nodes LEFT JOIN visits USING (tree_no, node_no) GROUP BY 1, 2, 3
)
SELECT node.* EXCLUDE (cover), node.new_cover / nullif(root.new_cover, 0) AS new_share,
    node.cover / root.cover AS stored_share
FROM counts node JOIN counts root ON node.tree_no = root.tree_no AND root.node_no = 0
