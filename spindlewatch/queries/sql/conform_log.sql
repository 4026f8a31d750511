WITH $conformed
SELECT $log_columns FROM conformed
