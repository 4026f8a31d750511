WITH $log,
numbered AS (
    SELECT *, ml_failure_probability AS probability,
        -row_number() OVER (PARTITION BY machine_id ORDER BY $newest_first) AS place
    FROM log WHERE machine_id IS NOT NULL AND ml_failure_probability IS NOT NULL
),
alerts AS (
    SELECT *, place - row_number() OVER (PARTITION BY machine_id ORDER BY place) AS island
    FROM numbered WHERE probability > 0.5
),
episodes AS (
    SELECT machine_id, max(place) + 1 AS place,
        min(timestamp_utc) AS started_at, max(timestamp_utc) AS last_alert_at, count(*) AS alerts,
        count(*) FILTER (probability > 0.7) AS criticals,
        count(*) FILTER (failure_target = 1) AS failures, max(probability) AS peak_probability
    FROM alerts GROUP BY machine_id, island
)
SELECT machine_id, row_number() OVER (PARTITION BY machine_id ORDER BY place) AS episode_no,
    started_at, last_alert_at, timestamp_utc AS cleared_at, alerts, criticals, failures,
    peak_probability
FROM episodes LEFT JOIN numbered USING (machine_id, place)
