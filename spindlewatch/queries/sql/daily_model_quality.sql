WITH $log,
ranked AS (
    SELECT log_date, failure_target AS label, ml_prediction_lead AS flag,
        rank() OVER (PARTITION BY log_date ORDER BY ml_failure_probability)
            + (count(*) OVER (PARTITION BY log_date, ml_failure_probability) - 1) / 2 AS mean_rank
    FROM log WHERE label IN (0, 1) AND flag IN (0, 1) AND ml_failure_probability IS NOT NULL
)
SELECT log_date,
    count(*) FILTER (label = 1 AND flag = 1) AS tp, count(*) FILTER (label = 0 AND flag = 1) AS fp,
    count(*) FILTER (label = 1 AND flag = 0) AS fn, count(*) FILTER (label = 0 AND flag = 0) AS tn,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    (sum(mean_rank * label) - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0)
        AS roc_auc
FROM ranked GROUP BY log_date
