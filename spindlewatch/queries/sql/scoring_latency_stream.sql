WITH $messages
SELECT u.message_id, u.machine_id, u.timestamp_utc, s.message_id AS scored_message_id,
    s.ml_failure_probability,
    (epoch_us(s.timestamp_utc) - epoch_us(u.timestamp_utc)) / 1e6 AS latency_seconds
FROM (FROM messages WHERE kind = 'unscored') u
LEFT JOIN (FROM messages WHERE kind = 'scored') s
    ON u.machine_id = s.machine_id AND u.product_id = s.product_id
    AND s.timestamp_utc BETWEEN u.timestamp_utc AND u.timestamp_utc + INTERVAL 600 SECOND
QUALIFY row_number() OVER (PARTITION BY u.message_id ORDER BY s.timestamp_utc, s.message_id) = 1
