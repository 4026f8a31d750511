WITH RECURSIVE $readings,
inputs AS (SELECT *, 'current' AS model_name, $features AS x FROM unique_readings WHERE complete),
$explained
SELECT $feature_names[f + 1] AS feature, avg(abs(attribution)) AS mean_abs_attribution,
    avg((attribution > 0)::INT) AS risk_share,
    avg(attribution) FILTER (machine_failure = 1) AS failure_mean_attribution,
    (SELECT count(*) FROM model_nodes WHERE model_name = 'current' AND feature_index = f) AS splits,
    (row_number() OVER (ORDER BY mean_abs_attribution DESC, f))::INT AS importance_rank
FROM (SELECT machine_failure, unnest(range(8)) AS f, unnest(phi) AS attribution FROM explained)
GROUP BY f
