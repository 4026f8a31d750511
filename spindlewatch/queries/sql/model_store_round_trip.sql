WITH RECURSIVE $boxes
SELECT model_name, tree_no, count(*)::INT AS nodes,
    (count(*) FILTER (feature_index < 0))::INT AS leaves, max(depth) AS depth,
    (count(DISTINCT feature_index) - 1)::INT AS features_used,
    arg_min(cover, node_no) AS root_cover,
    min(leaf_value) FILTER (feature_index < 0) AS min_leaf,
    max(leaf_value) FILTER (feature_index < 0) AS max_leaf,
    sum(leaf_value * cover) / root_cover AS expected_value
FROM boxes GROUP BY model_name, tree_no
