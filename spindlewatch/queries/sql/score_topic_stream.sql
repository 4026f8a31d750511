WITH RECURSIVE $messages,
inputs AS (SELECT *, 'current' AS model_name, $features AS x FROM messages WHERE kind = 'unscored'),
$scored
SELECT message_id, $telemetry_columns, $prediction FROM scored
