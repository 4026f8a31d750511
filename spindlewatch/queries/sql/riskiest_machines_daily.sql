WITH $log,
days AS (
    SELECT log_date, machine_id, count(*) AS predictions,
        count(*) FILTER (ml_failure_probability > 0.5) AS alerts,
        count(*) FILTER (ml_failure_probability > 0.7) AS criticals,
        max(ml_failure_probability) AS peak_probability
    FROM log WHERE machine_id IS NOT NULL AND ml_failure_probability IS NOT NULL GROUP BY ALL
)
SELECT log_date,
    (row_number() OVER (PARTITION BY log_date
        ORDER BY criticals DESC, alerts DESC, peak_probability DESC, machine_id))::INT AS risk_rank,
    * EXCLUDE (log_date)
FROM days WHERE alerts > 0 QUALIFY risk_rank <= 10
