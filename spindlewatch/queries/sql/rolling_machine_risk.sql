WITH $log
SELECT DISTINCT machine_id, timestamp_utc,
    count(*) OVER last_hour AS predictions,
    count(*) FILTER (ml_failure_probability > 0.5) OVER last_hour AS alerts,
    (sum(ml_failure_probability::DECIMAL(38, 18)) OVER last_hour)::DOUBLE / predictions
        AS mean_probability,
    max(ml_failure_probability) OVER last_hour AS max_probability
FROM log WHERE machine_id IS NOT NULL AND ml_failure_probability IS NOT NULL
WINDOW last_hour AS (
    PARTITION BY machine_id ORDER BY epoch_us(timestamp_utc)
    RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW)
