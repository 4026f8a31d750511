WITH $csv_readings, $readings,
history AS (
    SELECT * EXCLUDE (air_temperature_c, process_temperature_c, complete, labelled)
    FROM unique_readings
),
winners AS (
    SELECT * EXCLUDE (file_id, landed_at, line_no) FROM csv_readings
    QUALIFY row_number() OVER (
        PARTITION BY udi ORDER BY landed_at DESC, file_id DESC, line_no DESC) = 1
),
merged AS (
    SELECT winners.*, event_ts, fleet_machine_id FROM winners LEFT JOIN history USING (udi)
    UNION ALL
    SELECT * FROM history ANTI JOIN winners USING (udi)
)
SELECT merged.*, CASE WHEN history.udi IS NULL THEN 'inserted'
    WHEN merged IS DISTINCT FROM history THEN 'updated' ELSE 'unchanged' END AS change
FROM merged LEFT JOIN history ON merged.udi = history.udi
