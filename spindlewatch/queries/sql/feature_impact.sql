WITH RECURSIVE $readings,
inputs AS (SELECT udi, 'current' AS model_name, $features AS x FROM unique_readings WHERE complete),
$explained
SELECT *, if(attribution > 0, 'Risk', 'Stable') AS direction
FROM (SELECT udi, unnest($feature_names) AS feature, unnest(phi) AS attribution FROM explained)
