WITH $log
SELECT log_date, count(*) AS predictions, count(*) - count(DISTINCT ($log_columns)) AS repeats,
    count(*) FILTER (machine_id IS NULL AND product_id IS NULL AND type IS NULL
        AND failure_target IS NULL AND ml_prediction_lead IS NULL) AS short_rows,
    count(*) FILTER (NOT complete) AS incomplete,
    count(*) FILTER (failure_target IS NULL OR failure_target NOT IN (0, 1)) AS unlabelled,
    count(*) FILTER (ml_failure_probability IS NULL) AS no_probability,
    count(*) FILTER (ml_prediction_lead = 1 AND ml_failure_probability = 0.5)
        AS flagged_but_healthy,
    count(*) FILTER (ml_prediction_lead = 1 AND ml_failure_probability < 0.5
        OR ml_prediction_lead = 0 AND ml_failure_probability > 0.5) AS contradictions
FROM log GROUP BY log_date
