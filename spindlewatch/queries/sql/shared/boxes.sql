-- Every node with, per feature, the bounds of the rows that reach it and their share of cover.
boxes AS (
    SELECT *, 0 AS depth,
        ['-inf'::DOUBLE FOR f IN range(8)] AS low,
        ['inf'::DOUBLE FOR f IN range(8)] AS high,
        [1::DOUBLE FOR f IN range(8)] AS share
    FROM model_nodes WHERE node_no = 0
    UNION ALL
    SELECT c.*, p.depth + 1,
        [if(f = p.feature_index AND c.node_no = p.right_no,
            greatest(p.low[f + 1], p.threshold), p.low[f + 1]) FOR f IN range(8)],
        [if(f = p.feature_index AND c.node_no = p.left_no,
            least(p.high[f + 1], p.threshold), p.high[f + 1]) FOR f IN range(8)],
        [p.share[f + 1] * if(f = p.feature_index, c.cover / p.cover, 1) FOR f IN range(8)]
    FROM boxes p JOIN model_nodes c
        ON c.model_name = p.model_name AND c.tree_no = p.tree_no
        AND c.node_no IN (p.left_no, p.right_no)
),
leaves AS MATERIALIZED (
    SELECT *, row_number() OVER () AS leaf,
        low[1] AS l1, low[2] AS l2, low[3] AS l3, low[4] AS l4,
        low[5] AS l5, low[6] AS l6, low[7] AS l7, low[8] AS l8,
        high[1] AS h1, high[2] AS h2, high[3] AS h3, high[4] AS h4,
        high[5] AS h5, high[6] AS h6, high[7] AS h7, high[8] AS h8
    FROM boxes WHERE feature_index < 0
),
base_values AS (
    SELECT model_name, sum(leaf_value * list_product(share)) AS base_value FROM leaves GROUP BY ALL
)
