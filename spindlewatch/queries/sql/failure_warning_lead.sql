WITH $log,
failures AS (
    SELECT DISTINCT machine_id, timestamp_utc AS failed_at
    FROM log WHERE machine_id IS NOT NULL AND failure_target = 1
),
warnings AS (SELECT DISTINCT machine_id, timestamp_utc AS warned_at
    FROM log WHERE ml_prediction_lead = 1)
SELECT f.machine_id, failed_at, count(warned_at) AS warnings,
    min(warned_at) AS first_warning_at, max(warned_at) AS last_warning_at,
    (epoch_us(failed_at) - epoch_us(min(warned_at))) / 1e6 AS lead_seconds
FROM failures f LEFT JOIN warnings w ON f.machine_id = w.machine_id
    AND warned_at >= failed_at - INTERVAL 1 HOUR AND warned_at < failed_at
GROUP BY f.machine_id, failed_at
