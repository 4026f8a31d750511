WITH $log
SELECT $log_columns FROM log WHERE machine_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY $newest_first) = 1
