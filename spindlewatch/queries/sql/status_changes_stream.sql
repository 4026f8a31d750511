WITH $log,
points AS (
    SELECT machine_id, timestamp_utc, max(ml_failure_probability) AS probability
    FROM log WHERE machine_id IS NOT NULL AND ml_failure_probability IS NOT NULL GROUP BY ALL
)
SELECT *,
    lag($status, 1, 'HEALTHY') OVER (PARTITION BY machine_id ORDER BY timestamp_utc)
        AS previous_status,
    $status AS status
FROM points QUALIFY status != previous_status
