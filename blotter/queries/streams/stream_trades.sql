WITH texts AS (
    SELECT event_id, detail AS text
    FROM bus_events WHERE source = 'investment.trading' AND detail_type = 'TradeExecuted'
),
$json_trades
SELECT event_id, if(raw_price > 1000000, 'HIGH_VALUE', 'STANDARD') AS route, trade_id, instrument,
    quantity, price, trade_date, coalesce(sector, 'UNKNOWN') AS sector,
    coalesce(currency, 'USD') AS currency, coalesce(exchange, 'UNKNOWN') AS listing_exchange
FROM json_trades LEFT JOIN instruments ON instrument = instrument_code
WHERE ingest_ok
