-- The rows of `inputs`, which have a `model_name` and their features `x`, with their score.
$boxes,
points AS MATERIALIZED (
    SELECT *, row_number() OVER () AS point,
        x[1] AS x1, x[2] AS x2, x[3] AS x3, x[4] AS x4, x[5] AS x5, x[6] AS x6, x[7] AS x7,
        x[8] AS x8
    FROM (SELECT DISTINCT model_name, x FROM inputs WHERE list_count(x) = 8)
),
-- Bit f of `failed_tests` is set if a point is outside a leaf's bounds for feature f.
outcomes AS NOT MATERIALIZED (
    SELECT point, leaf, tree_no, leaf_value,
        (x1 <= l1 OR x1 > h1)::INT + 2 * (x2 <= l2 OR x2 > h2)::INT
        + 4 * (x3 <= l3 OR x3 > h3)::INT + 8 * (x4 <= l4 OR x4 > h4)::INT
        + 16 * (x5 <= l5 OR x5 > h5)::INT + 32 * (x6 <= l6 OR x6 > h6)::INT
        + 64 * (x7 <= l7 OR x7 > h7)::INT + 128 * (x8 <= l8 OR x8 > h8)::INT AS failed_tests
    FROM points JOIN leaves USING (model_name)
),
margins AS (
    -- Decimals add up exactly, so rows that reach the same leaves tie exactly.
    SELECT point, sum(leaf_value::DECIMAL(38, 24))::DOUBLE AS margin
    FROM outcomes WHERE failed_tests = 0 GROUP BY point
),
scored AS (
    SELECT inputs.*, point, margin, 1 / (1 + exp(-margin)) AS probability
    FROM inputs LEFT JOIN (points JOIN margins USING (point)) USING (model_name, x)
)
