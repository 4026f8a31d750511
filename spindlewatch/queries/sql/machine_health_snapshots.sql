WITH RECURSIVE $log, $shown_log,
inputs AS (
    SELECT * RENAME (probability AS logged), 'current' AS model_name, $features AS x,
        least(count(*) OVER (PARTITION BY machine_id), 100) AS recent_count
    FROM shown_log WHERE machine_id IS NOT NULL QUALIFY machine_age = 1
),
$explained
SELECT machine_id, feature, attribution, if(attribution > 0, 'Risk', 'Stable') AS direction,
    recent_count, timestamp_utc, logged AS probability, imputed, status, severity, alert
FROM (SELECT *, unnest($feature_names) AS feature, unnest(phi) AS attribution FROM explained)
