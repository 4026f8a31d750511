WITH RECURSIVE $readings,
inputs AS (SELECT udi, 'current' AS model_name, $features AS x FROM readings),
$scored
SELECT udi, $prediction, $risk_labels FROM scored
