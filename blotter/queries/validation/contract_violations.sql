WITH $bus,
texts AS (
    SELECT event_id, coalesce(detail, '{}') AS text FROM bus WHERE detail_type = 'TradeExecuted'
),
$json_trades
SELECT event_id, ingest_ok AS is_valid,
    CASE WHEN doc IS NULL THEN ': json' WHEN NOT is_object THEN ': type' ELSE concat_ws('; ',
        if(types['trade_id'] IS NULL, ': required trade_id', NULL),
        if(types['instrument'] IS NULL, ': required instrument', NULL),
        if(types['quantity'] IS NULL, ': required quantity', NULL),
        if(types['price'] IS NULL, ': required price', NULL),
        if(types['trader_id'] IS NULL, ': required trader_id', NULL),
        if(types['direction'] IS NULL, ': required direction', NULL),
        if(types['direction'] <> 'string', 'direction: type', NULL),
        if(types['direction'] <> 'string' OR direction NOT IN ('BUY', 'SELL'),
            'direction: enum', NULL),
        if(types['exchange'] <> 'string', 'exchange: type', NULL),
        if(types['instrument'] <> 'string', 'instrument: type', NULL),
        if(length(instrument) < 1, 'instrument: minLength', NULL),
        if(length(instrument) > 10, 'instrument: maxLength', NULL),
        if(types['price'] <> 'number', 'price: type', NULL),
        if(raw_price < 0.01, 'price: minimum', NULL),
        if(types['quantity'] <> 'number', 'quantity: type', NULL),
        if(raw_quantity < 1, 'quantity: minimum', NULL),
        if(types['timestamp'] <> 'string', 'timestamp: type', NULL),
        if(types['trade_id'] <> 'string', 'trade_id: type', NULL),
        if(NOT regexp_full_match(trade_id, 'TRD[0-9]{10}'), 'trade_id: pattern', NULL),
        if(types['trader_id'] <> 'string', 'trader_id: type', NULL),
        if(NOT regexp_full_match(trader_id, 'TRD[0-9]{3}'), 'trader_id: pattern', NULL)
    ) END AS violations
FROM json_trades
