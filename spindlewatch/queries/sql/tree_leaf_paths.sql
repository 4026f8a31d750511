WITH RECURSIVE $boxes
SELECT * FROM (
    SELECT model_name, tree_no, node_no, unnest(range(8))::INT AS feature_index,
        nullif(unnest(low), '-inf'::DOUBLE) AS lower_bound,
        nullif(unnest(high), 'inf'::DOUBLE) AS upper_bound,
        unnest(share) AS cover_fraction, leaf_value, base_value
    FROM leaves JOIN base_values USING (model_name))
WHERE lower_bound IS NOT NULL OR upper_bound IS NOT NULL
