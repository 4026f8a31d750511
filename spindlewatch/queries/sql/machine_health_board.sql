WITH RECURSIVE $log, $shown_log,
inputs AS (
    SELECT * RENAME (probability AS logged), 'current' AS model_name, $features AS x
    FROM shown_log WHERE machine_age = 1
),
$explained,
totals AS (
    SELECT machine_id, count(*) AS predictions,
        count(*) FILTER (machine_age <= 100) AS recent_count,
        avg(ml_failure_probability) FILTER (machine_age <= 100) AS recent_mean_probability
    FROM shown_log GROUP BY ALL
)
SELECT totals.*, timestamp_utc, logged AS probability, imputed, status, alert_reason,
    $feature_names[list_position(phi, list_max(phi))] AS top_driver,
    list_max(phi) AS top_attribution,
    (epoch_us((SELECT max(timestamp_utc) FROM log)) - epoch_us(timestamp_utc)) / 1e6
        AS silent_seconds
FROM totals JOIN explained USING (machine_id)
