WITH $readings,
counts AS (
    SELECT grouping(type) = 1 AS is_total, type, count(*) AS records,
        count(*) FILTER (machine_failure IN (0, 1)) AS labelled,
        count(*) FILTER (machine_failure = 1) AS failures,
        count(*) FILTER (machine_failure IN (0, 1) AND complete) AS trainable
    FROM readings GROUP BY ROLLUP (type)
)
SELECT *, failures / nullif(labelled, 0) AS failure_rate,
    15 * failures / nullif(labelled + 14 * failures, 0) AS weighted_failure_share
FROM counts
