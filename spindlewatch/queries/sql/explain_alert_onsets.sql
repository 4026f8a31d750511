WITH RECURSIVE $readings,
inputs AS (
    SELECT *, 'current' AS model_name, $features AS x
    FROM unique_readings WHERE complete AND fleet_machine_id IS NOT NULL AND event_ts IS NOT NULL
),
$explained,
paired AS (
    SELECT *, lag(udi) OVER timeline AS previous_udi,
        lag(probability) OVER timeline AS previous_probability,
        lag(phi) OVER timeline AS previous_phi
    FROM explained WINDOW timeline AS (PARTITION BY fleet_machine_id ORDER BY event_ts, udi)
)
SELECT udi, fleet_machine_id, event_ts, probability, previous_udi, previous_probability,
    $feature_names[list_position(rises, list_max(rises))] AS driver,
    list_max(rises) AS attribution_rise
FROM (SELECT *, [phi[i] - previous_phi[i] FOR i IN range(1, 9)] AS rises FROM paired)
WHERE probability > 0.5 AND previous_probability <= 0.5
