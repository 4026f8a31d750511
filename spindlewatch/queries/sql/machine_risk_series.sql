WITH $log, $shown_log
SELECT machine_id,
    (row_number() OVER (PARTITION BY machine_id ORDER BY machine_age DESC))::INT AS position,
    timestamp_utc, ml_failure_probability
FROM shown_log WHERE machine_age <= 100 AND machine_id IS NOT NULL
