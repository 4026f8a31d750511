csv_lines AS (
    SELECT *, if(
        regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+'),
        [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)],
        NULL) AS fields
    FROM (
        SELECT file_id, landed_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (
            SELECT *, regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n')
                AS lines
            FROM reading_files))
),
csv_headers AS (
    SELECT file_id, len(names) AS width,
        [list_position(names, name) FOR name IN required] AS places,
        len([name FOR name IN required IF NOT list_contains(names, name)]) AS missing_headers,
        missing_headers = 0
            AND len([name FOR name IN names IF list_contains(required, name)]) = 9 AS usable
    FROM (
        SELECT file_id, coalesce(fields, []) AS names, [
            'UDI', 'Product ID', 'Type', 'Air temperature [K]', 'Process temperature [K]',
            'Rotational speed [rpm]', 'Torque [Nm]', 'Tool wear [min]', 'Machine failure'
        ] AS required
        FROM csv_lines WHERE line_no = 1)
),
csv_values AS (
    SELECT *, [
        if(regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(text AS DOUBLE)), try_cast(text AS DOUBLE), NULL)
        FOR text IN texts] AS numbers
    FROM (
        SELECT file_id, landed_at, line_no, [fields[place] FOR place IN places] AS texts
        FROM csv_lines JOIN csv_headers USING (file_id)
        WHERE line_no > 1 AND usable AND len(fields) = width)
),
csv_readings AS (
    SELECT file_id, landed_at, line_no,
        try_cast(trunc(numbers[1]) AS BIGINT) AS udi,
        nullif(texts[2], '') AS product_id,
        nullif(texts[3], '') AS type,
        numbers[4] AS air_temperature_k,
        numbers[5] AS process_temperature_k,
        try_cast(trunc(numbers[6]) AS BIGINT) AS rotational_speed_rpm,
        numbers[7] AS torque_nm,
        try_cast(trunc(numbers[8]) AS BIGINT) AS tool_wear_min,
        try_cast(trunc(numbers[9]) AS INT) AS machine_failure
    FROM csv_values WHERE udi IS NOT NULL
)
