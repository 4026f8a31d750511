round_even(probability * 10000, 0) / 10000 AS ml_failure_probability,
(probability > 0.5)::INT AS ml_prediction_lead
