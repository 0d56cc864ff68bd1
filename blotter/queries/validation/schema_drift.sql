WITH $bus,
texts AS (SELECT detail_type, published_at, detail AS text FROM bus),
$json_trades,
fields AS (
    SELECT detail_type, published_at, types, unnest(list_distinct(keys || if(
        detail_type = 'TradeExecuted',
        ['trade_id', 'instrument', 'trader_id', 'direction', 'timestamp', 'quantity', 'price'], []
    ))) AS field
    FROM json_trades WHERE is_object
),
typed AS (
    SELECT *, coalesce(types[field], 'absent') AS json_type, CASE
        WHEN field IN ('trade_id', 'instrument', 'trader_id', 'direction', 'timestamp',
            'exchange', 'correlation_id') THEN 'string'
        WHEN field IN ('quantity', 'price') THEN 'number'
        WHEN field = 'instrument_metadata' THEN 'object' END AS declared
    FROM fields
)
SELECT detail_type, field, json_type,
    CASE WHEN detail_type IS DISTINCT FROM 'TradeExecuted' THEN 'NO_CONTRACT'
        WHEN json_type = 'absent' THEN 'MISSING' WHEN declared IS NULL THEN 'ADDED'
        WHEN declared <> json_type THEN 'RETYPED' ELSE 'OK' END AS status,
    count(*) AS event_count, min(published_at) AS first_seen, max(published_at) AS last_seen
FROM typed
GROUP BY ALL
