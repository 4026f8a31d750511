WITH RECURSIVE $readings,
inputs AS (
    SELECT *, 'current' AS model_name, $features AS x
    FROM unique_readings WHERE complete AND fleet_machine_id IS NOT NULL
),
$explained
SELECT fleet_machine_id, $feature_names[list_position(phi, list_max(phi))] AS driver,
    count(*) AS alerts, count(*) FILTER (machine_failure = 1) AS failures,
    avg(list_max(phi)) AS mean_attribution,
    alerts / sum(alerts) OVER (PARTITION BY fleet_machine_id) AS share_of_alerts
FROM explained WHERE probability > 0.5 GROUP BY 1, 2
