WITH RECURSIVE $readings,
inputs AS (
    SELECT machine_failure AS label, 'current' AS model_name, $features AS x
    FROM readings WHERE complete AND labelled
),
$scored,
verdicts AS (SELECT label, (probability > 0.5)::INT AS predicted FROM scored),
counts AS (
    SELECT class,
        (SELECT count(*) FROM verdicts WHERE label = class AND predicted = class) AS hits,
        (SELECT count(*) FROM verdicts WHERE predicted = class) AS claims,
        (SELECT count(*) FROM verdicts WHERE label = class) AS support
    FROM range(2) AS classes(class)
),
classes AS (
    SELECT *, coalesce(hits / nullif(claims, 0), 0) AS p,
        coalesce(hits / nullif(support, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f,
        coalesce(support / nullif(sum(support) OVER (), 0), 0) AS weight
    FROM counts
)
SELECT class::VARCHAR AS line, p AS "precision", r AS recall, f AS f1, support FROM classes
UNION ALL
SELECT 'accuracy', NULL, NULL, coalesce(sum(hits) / nullif(sum(support), 0), 0),
    sum(support)::BIGINT
FROM classes
UNION ALL
SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes
UNION ALL
SELECT 'weighted avg', sum(p * weight), sum(r * weight), sum(f * weight), sum(support)::BIGINT
FROM classes
