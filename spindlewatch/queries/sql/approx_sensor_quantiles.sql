WITH $readings,
measurements AS (
    SELECT CASE machine_failure WHEN 0 THEN 'normal' WHEN 1 THEN 'failure' ELSE 'unlabelled' END
            AS outcome,
        unnest($feature_names[:6]) AS feature, unnest(($features)[:6]) AS value
    FROM unique_readings
),
sorted AS (
    SELECT outcome, feature, count(*) AS value_count, list(value ORDER BY value) AS ascending
    FROM measurements WHERE value IS NOT NULL GROUP BY ALL
)
SELECT outcome, feature, "percent", value_count,
    ascending[(value_count * "percent" + 99) // 100] AS estimate
FROM (SELECT *, unnest([1, 5, 25, 50, 75, 95, 99]) AS "percent" FROM sorted)
