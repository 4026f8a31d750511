WITH $log, $shown_log
SELECT (row_number() OVER (ORDER BY age DESC))::INT AS position, timestamp_utc,
    ml_failure_probability
FROM shown_log WHERE age <= 100
