WITH $log, $conformed,
final_attempts AS (
    SELECT DISTINCT * FROM conformed QUALIFY attempt = max(attempt) OVER (PARTITION BY write_id)
)
SELECT write_id, row_no, timestamp_utc::DATE AS log_date, $log_columns
FROM final_attempts WHERE timestamp_utc IS NOT NULL
UNION ALL
SELECT NULL, NULL, log_date, $log_columns FROM log
