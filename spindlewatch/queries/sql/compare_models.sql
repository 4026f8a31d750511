WITH RECURSIVE $readings,
inputs AS (
    SELECT *, unnest(['current', 'candidate']) AS model_name, $features AS x
    FROM unique_readings WHERE complete
),
$scored,
rated AS (
    SELECT *, $status AS status
    FROM (
        SELECT * REPLACE (round_even(probability * 10000, 0) / 10000 AS probability),
            scored.probability AS unrounded
        FROM scored)
)
SELECT a.status AS current_status, b.status AS candidate_status, count(*) AS readings,
    count(*) FILTER (a.machine_failure = 1) AS failures,
    count(DISTINCT a.fleet_machine_id) AS machines,
    avg(abs(a.unrounded - b.unrounded)) AS mean_abs_change,
    max(abs(a.unrounded - b.unrounded)) AS max_abs_change
FROM rated a JOIN rated b USING (udi)
WHERE a.model_name = 'current' AND b.model_name = 'candidate' GROUP BY ALL
