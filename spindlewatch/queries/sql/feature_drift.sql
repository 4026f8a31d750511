WITH $readings, $log,
history AS (
    SELECT unnest(($features)[:6]) AS value, unnest($feature_names[:6]) AS feature
    FROM unique_readings WHERE complete
),
live AS (
    SELECT log_date, unnest(($features)[:6]) AS value, unnest($feature_names[:6]) AS feature
    FROM log WHERE complete
),
cuts AS (
    SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM history GROUP BY ALL)
),
profiles AS (
    SELECT log_date, feature, predictions, mean,
        [greatest(coalesce(counts[bin], 0) / predictions, 0.0001) FOR bin IN range(10)] AS shares
    FROM (
        SELECT log_date, feature, count(*) AS predictions, avg(value) AS mean,
            histogram(len([cut FOR cut IN cuts IF cut < value])) AS counts
        FROM (FROM live UNION ALL BY NAME FROM history) JOIN cuts USING (feature)
        GROUP BY log_date, feature)
)
SELECT d.log_date, feature, d.predictions, d.mean AS day_mean, b.mean AS baseline_mean,
    list_sum([(d.shares[i] - b.shares[i]) * ln(d.shares[i] / b.shares[i]) FOR i IN range(1, 11)])
        AS psi
FROM profiles d JOIN profiles b USING (feature)
WHERE d.log_date IS NOT NULL AND b.log_date IS NULL
