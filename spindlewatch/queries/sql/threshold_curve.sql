WITH $log,
levels AS (
    SELECT ml_failure_probability AS threshold, count(*) FILTER (failure_target = 1) AS failures,
        count(*) FILTER (failure_target = 0) AS normals
    FROM log WHERE failure_target IN (0, 1) AND threshold IS NOT NULL GROUP BY ALL
),
counts AS (
    SELECT threshold,
        (sum(failures) OVER (ORDER BY threshold))::BIGINT AS fn,
        (sum(normals) OVER (ORDER BY threshold))::BIGINT AS tn,
        (sum(failures) OVER ())::BIGINT - fn AS tp, (sum(normals) OVER ())::BIGINT - tn AS fp
    FROM levels
)
SELECT threshold, tp, fp, fn, tn, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(fp / nullif(fp + tn, 0), 0) AS false_positive_rate, 15 * fn + fp AS cost,
    row_number() OVER (ORDER BY cost, threshold DESC) = 1 AS is_best
FROM counts
