WITH $log, $conformed,
final_attempts AS (
    SELECT DISTINCT * FROM conformed QUALIFY attempt = max(attempt) OVER (PARTITION BY write_id)
),
equal_rows AS (
    SELECT *, count(*) AS copies
    FROM (
        SELECT $log_columns FROM final_attempts WHERE timestamp_utc IS NOT NULL
        UNION ALL
        SELECT $log_columns FROM log)
    GROUP BY ALL
)
SELECT timestamp_utc::DATE AS log_date, count(*) AS stored,
    count(*) FILTER (ml_failure_probability > 0.5) AS stored_alerts,
    sum(copies)::BIGINT AS streamed,
    sum(if(ml_failure_probability > 0.5, copies, 0))::BIGINT AS streamed_alerts
FROM equal_rows GROUP BY ALL
