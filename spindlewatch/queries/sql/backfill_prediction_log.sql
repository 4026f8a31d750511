WITH RECURSIVE $readings,
inputs AS (
    SELECT *, 'current' AS model_name, $features AS x
    FROM (SELECT udi, $as_telemetry FROM unique_readings WHERE event_ts IS NOT NULL)
),
$scored
SELECT udi, timestamp_utc::DATE AS log_date, $telemetry_columns, $prediction FROM scored
