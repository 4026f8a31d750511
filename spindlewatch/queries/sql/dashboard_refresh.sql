WITH RECURSIVE $log, $shown_log,
inputs AS (
    SELECT * EXCLUDE (probability), 'current' AS model_name, $features AS x
    FROM shown_log WHERE age = 1
),
$explained
SELECT (row_number() OVER (ORDER BY chart.age DESC))::INT AS position, chart.timestamp_utc,
    chart.ml_failure_probability, count(*) OVER () AS recent_count, newest.imputed, newest.status,
    newest.severity, newest.alert, newest.phi AS attributions
FROM shown_log chart, explained newest WHERE chart.age <= 100
UNION ALL BY NAME
SELECT 0 AS recent_count, 'N/A' AS status, 'Waiting...' AS alert WHERE NOT EXISTS (FROM log)
