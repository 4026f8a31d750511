SELECT least(count(*), 100) AS recent_count FROM prediction_log
