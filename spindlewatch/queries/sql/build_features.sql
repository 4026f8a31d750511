WITH $log
SELECT timestamp_utc, machine_id, $feature_columns FROM (SELECT *, $features AS x FROM log)
