WITH RECURSIVE $log,
inputs AS (
    SELECT * RENAME (ml_failure_probability AS previous_probability,
        ml_prediction_lead AS previous_lead),
        'candidate' AS model_name, $features AS x
    FROM log
),
$scored
SELECT $telemetry_columns,
    if(complete, round_even(probability * 10000, 0) / 10000, previous_probability)
        AS ml_failure_probability,
    if(complete, (probability > 0.5)::INT, previous_lead) AS ml_prediction_lead,
    previous_probability, previous_lead, complete AS rescored
FROM scored
