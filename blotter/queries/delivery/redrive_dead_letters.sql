WITH $attempts,
$bus
SELECT event_id, failures, dead_at, if(source IS NULL, 'NOT_ARCHIVED', 'REPLAYED') AS action,
    source, detail_type, detail, published_at
FROM deaths LEFT JOIN bus USING (event_id)
WHERE recovered_at IS NULL
