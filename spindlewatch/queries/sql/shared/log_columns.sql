$telemetry_columns, ml_failure_probability, ml_prediction_lead
