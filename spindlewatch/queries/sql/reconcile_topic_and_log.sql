WITH $log, $messages,
published AS (SELECT DISTINCT timestamp_utc, machine_id, product_id
    FROM messages WHERE kind = 'scored'),
logged AS (
    SELECT DISTINCT timestamp_utc, machine_id, product_id FROM log
    WHERE machine_id IS NOT NULL AND log_date IN (SELECT timestamp_utc::DATE FROM published)
)
SELECT coalesce(p.timestamp_utc, l.timestamp_utc)::DATE AS log_date,
    coalesce(p.machine_id, l.machine_id) AS machine_id,
    count(*) FILTER (p.machine_id = l.machine_id) AS in_both,
    count(*) FILTER (l.machine_id IS NULL) AS topic_only,
    count(*) FILTER (p.machine_id IS NULL) AS log_only
FROM published p FULL JOIN logged l ON p.timestamp_utc = l.timestamp_utc
    AND p.machine_id = l.machine_id AND p.product_id IS NOT DISTINCT FROM l.product_id
GROUP BY 1, 2
