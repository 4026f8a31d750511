WITH $messages,
deliveries AS (SELECT message_id, count(*) AS times FROM telemetry_messages GROUP BY ALL),
delays AS (
    SELECT *, (epoch_us(published_at) - epoch_us(timestamp_utc)) / 1e6 AS delay
    FROM messages JOIN deliveries USING (message_id)
)
SELECT date_trunc('hour', published_at) AS hour_start, sum(times)::BIGINT AS deliveries,
    count(*) AS messages, count(*) FILTER (kind = 'scored') AS scored,
    count(*) FILTER (kind = 'unscored') AS unscored,
    count(*) FILTER (kind = 'malformed') AS malformed,
    count(*) FILTER (kind != 'malformed' AND tool_wear_min IS NULL) AS wear_dropped,
    count(*) FILTER (delay > 600) AS late, max(delay) AS max_delay_seconds
FROM delays GROUP BY 1
