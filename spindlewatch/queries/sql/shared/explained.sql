-- `scored` with the Shapley values `phi`, summed over every subset of a leaf's tested features.
$scored,
leaf_subsets AS MATERIALIZED (
    SELECT leaf, leaf_value, share, tested, subset
    FROM (
        SELECT *, list_sum([if(share[f + 1] < 1, 1 << f, 0) FOR f IN range(8)])::INT AS tested,
            unnest(range(256))::INT AS subset
        FROM leaves WHERE model_name IN (SELECT model_name FROM inputs))
    WHERE subset & tested = subset
),
leaf_terms AS (
    SELECT k.leaf, o.subset AS failed_tests, f, sum(
        k.leaf_value * (1 - ((o.subset >> f) & 1) - k.share[f + 1])
        * list_product([if((k.subset >> j) & 1 = 1 OR j = f, 1, k.share[j + 1]) FOR j IN range(8)])
        * factorial(bit_count(k.subset)) * factorial(bit_count(k.tested) - bit_count(k.subset) - 1)
        / factorial(bit_count(k.tested))) AS term
    FROM leaf_subsets k JOIN leaf_subsets o USING (leaf)
    JOIN range(8) AS features(f) ON ((k.tested - k.subset) >> f) & 1 = 1
    WHERE k.subset & o.subset = 0
    GROUP BY ALL
),
leaf_values AS MATERIALIZED (
    PIVOT leaf_terms ON f IN (0, 1, 2, 3, 4, 5, 6, 7) USING sum(term)
),
attributions AS (
    SELECT point,
        [sum("0"), sum("1"), sum("2"), sum("3"), sum("4"), sum("5"), sum("6"), sum("7")] AS sums
    FROM outcomes JOIN leaf_values USING (leaf, failed_tests) GROUP BY point
),
explained AS (
    SELECT scored.*, [coalesce(value, 0) FOR value IN sums] AS phi
    FROM scored LEFT JOIN attributions USING (point)
)
