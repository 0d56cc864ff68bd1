WITH $bus,
texts AS (
    SELECT event_id, published_at, detail AS text
    FROM bus WHERE source = 'investment.trading' AND detail_type = 'TradeExecuted'
),
$json_trades
SELECT event_id, published_at, trade_id, instrument, trader_id, quantity, price, team, bank,
    quantity::DECIMAL(19, 4) * price > max_trade_limit AS over_limit
FROM json_trades LEFT JOIN traders USING (trader_id)
WHERE ingest_ok AND raw_price > 1000000
