WITH RECURSIVE $readings,
prepared AS (
    SELECT udi, $features AS f, air_temperature_k - 273.15 AS air,
        process_temperature_k - 273.15 AS process, round_even(torque_nm * 100, 0) / 100 AS torque
    FROM unique_readings WHERE complete
),
inputs AS (
    SELECT udi, 'current' AS model_name,
        unnest(['training', 'stream', 'spot_check', 'dashboard']) AS variant,
        unnest([
            f,
            f[:4] || [torque] || f[6:],
            [air, process, round_even((process - air) * 100, 0) / 100] || f[4:],
            f[:2] || [f[2] - f[1], f[4], torque] || f[6:]]) AS x
    FROM prepared
),
$scored
SELECT b.variant, count(*) AS readings,
    count(*) FILTER (abs(a.margin - b.margin) > 1e-9) AS changed,
    count(*) FILTER ((a.probability > 0.5) != (b.probability > 0.5)) AS flag_flips,
    avg(abs(a.probability - b.probability)) AS mean_abs_change,
    max(abs(a.probability - b.probability)) AS max_abs_change
FROM scored a JOIN scored b USING (udi)
WHERE a.variant = 'training' AND b.variant != 'training' GROUP BY ALL
