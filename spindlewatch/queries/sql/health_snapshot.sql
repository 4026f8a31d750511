WITH RECURSIVE $log, $shown_log,
inputs AS (
    SELECT * RENAME (probability AS logged), 'current' AS model_name, $features AS x
    FROM shown_log WHERE age = 1
),
$explained
SELECT feature, attribution, if(attribution > 0, 'Risk', 'Stable') AS direction,
    (SELECT least(count(*), 100) FROM log) AS recent_count,
    timestamp_utc, logged AS probability, imputed, status, severity, alert
FROM (SELECT *, unnest($feature_names) AS feature, unnest(phi) AS attribution FROM explained)
UNION ALL BY NAME
SELECT 0 AS recent_count, 'N/A' AS status, 'Waiting...' AS alert WHERE NOT EXISTS (FROM log)
