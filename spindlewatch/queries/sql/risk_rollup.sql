WITH $log
SELECT ['day_type', 'day', 'type', 'all'][grouping(log_date, type) + 1] AS level, log_date, type,
    count(*) AS predictions,
    count(DISTINCT machine_id) AS machines,
    count(*) FILTER (ml_failure_probability > 0.7) AS critical,
    count(*) FILTER (ml_failure_probability > 0.5 AND ml_failure_probability <= 0.7) AS warning,
    count(*) FILTER (ml_failure_probability <= 0.5) AS healthy,
    count(*) FILTER (ml_failure_probability IS NULL) AS unscored,
    avg(ml_failure_probability) AS mean_probability,
    max(ml_failure_probability) AS max_probability
FROM log GROUP BY CUBE (log_date, type) HAVING predictions > 0
