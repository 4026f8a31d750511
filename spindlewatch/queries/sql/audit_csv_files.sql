WITH $csv_readings,
line_counts AS (
    SELECT file_id, count(*) FILTER (line_no > 1 AND line != '') AS data_lines
    FROM csv_lines GROUP BY ALL
),
reading_counts AS (
    SELECT file_id, count(udi) AS readings,
        count(udi) FILTER (air_temperature_k + process_temperature_k + rotational_speed_rpm
            + torque_nm + tool_wear_min IS NULL) AS incomplete,
        count(udi) FILTER (machine_failure = 1) AS failures, count(DISTINCT udi) AS distinct_udis
    FROM csv_headers LEFT JOIN csv_readings USING (file_id) GROUP BY ALL
)
SELECT file_id,
    CASE WHEN content IN ('', chr(65279)) THEN 'empty'
        WHEN usable THEN 'usable' ELSE 'bad_header' END AS verdict,
    missing_headers::INT AS missing_headers, data_lines, readings,
    data_lines - readings AS rejected,
    incomplete, failures, distinct_udis,
    nullif(min(file_id) OVER (PARTITION BY content), file_id) AS copy_of
FROM reading_files JOIN csv_headers USING (file_id) JOIN line_counts USING (file_id)
JOIN reading_counts USING (file_id)
