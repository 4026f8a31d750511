WITH $log
SELECT log_date, $log_columns, count(*) AS copies FROM log GROUP BY ALL
