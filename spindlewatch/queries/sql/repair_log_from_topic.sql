WITH $log, $messages,
firsts AS (
    SELECT $log_columns FROM messages WHERE kind = 'scored'
    QUALIFY message_id = min(message_id) OVER (PARTITION BY timestamp_utc, machine_id, product_id)
),
matches AS (
    SELECT l.* EXCLUDE (log_date, complete),
        l.ml_failure_probability IS NULL AND m.machine_id IS NOT NULL AS filled,
        m.ml_failure_probability AS sent_probability, m.ml_prediction_lead AS sent_lead
    FROM log l LEFT JOIN firsts m ON l.timestamp_utc = m.timestamp_utc
        AND l.machine_id = m.machine_id AND l.product_id IS NOT DISTINCT FROM m.product_id
)
SELECT $telemetry_columns,
    if(filled, sent_probability, ml_failure_probability) AS ml_failure_probability,
    if(filled, sent_lead, ml_prediction_lead) AS ml_prediction_lead,
    if(filled, 'filled', 'kept') AS action
FROM matches
UNION ALL
SELECT m.*, 'inserted' FROM firsts m ANTI JOIN log l ON l.timestamp_utc = m.timestamp_utc
    AND l.machine_id = m.machine_id AND l.product_id IS NOT DISTINCT FROM m.product_id
