-- Reads "json_trades" and lists the keys that break the published contract.
published_faults AS (
    SELECT *, CASE WHEN NOT is_object THEN ['$'] ELSE list_sort(list_distinct([
        if(regexp_full_match(trade_id, 'TRD[0-9]{10}'), NULL, 'trade_id'),
        if(regexp_full_match(trader_id, 'TRD[0-9]{3}'), NULL, 'trader_id'),
        if(length(instrument) BETWEEN 1 AND 10, NULL, 'instrument'),
        if(direction IN ('BUY', 'SELL'), NULL, 'direction'),
        if(time_text IS NOT NULL, NULL, 'timestamp'),
        if(raw_quantity >= 1, NULL, 'quantity'),
        if(raw_price >= 0.01, NULL, 'price'),
        if(types['exchange'] <> 'string', 'exchange', NULL),
        if(types['correlation_id'] <> 'string', 'correlation_id', NULL),
        if(types['instrument_metadata'] <> 'object', 'instrument_metadata', NULL),
        if(json_type(doc, '/instrument_metadata/sector') <> 'VARCHAR',
            'instrument_metadata.sector', NULL),
        if(json_type(doc, '/instrument_metadata/exchange') <> 'VARCHAR',
            'instrument_metadata.exchange', NULL),
        if(NOT regexp_full_match((doc -> '/instrument_metadata/currency')::VARCHAR, '"[A-Z]{3}"'),
            'instrument_metadata.currency', NULL)
    ] || list_filter(keys, lambda k: k NOT IN (
        'trade_id', 'trader_id', 'instrument', 'direction', 'timestamp', 'quantity', 'price',
        'exchange', 'correlation_id', 'instrument_metadata'
    )))) END AS faults
    FROM json_trades
)
