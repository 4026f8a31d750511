WITH $log, $shown_log
SELECT machine_id, timestamp_utc, probability, imputed, status, severity, alert
FROM shown_log WHERE machine_age = 1 AND machine_id IS NOT NULL
UNION ALL
SELECT NULL, timestamp_utc, probability, imputed, status, severity, alert
FROM shown_log WHERE age = 1
