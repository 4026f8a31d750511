WITH RECURSIVE $readings,
inputs AS (SELECT *, 'current' AS model_name, $features AS x FROM unique_readings WHERE complete),
$explained,
reasons AS (
    SELECT udi, fleet_machine_id, event_ts,
        round_even(probability * 10000, 0) / 10000 AS probability,
        unnest($feature_names) AS feature, unnest(x) AS feature_value, unnest(phi) AS attribution,
        unnest(range(8)) AS f
    FROM explained
)
SELECT udi, (row_number() OVER (PARTITION BY udi ORDER BY attribution DESC, f))::INT AS reason_rank,
    * EXCLUDE (udi, f)
FROM reasons WHERE probability > 0.7 AND attribution > 0 QUALIFY reason_rank <= 3
