WITH $log, $shown_log
SELECT timestamp_utc, machine_id, product_id, probability, status, severity, alert, alert_reason
FROM shown_log WHERE status != 'HEALTHY' OR alert_reason != 'Normal'
