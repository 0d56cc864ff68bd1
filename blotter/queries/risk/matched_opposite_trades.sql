WITH $lake,
trades AS (
    SELECT DISTINCT trade_id, trader_id, instrument, "timestamp", quantity, price, direction,
        epoch_us(event_time) AS micros
    FROM lake
    WHERE trader_id IS NOT NULL AND quantity > 0 AND price > 0
)
SELECT b.trade_id AS buy_trade_id, s.trade_id AS sell_trade_id, instrument, quantity, price,
    b.trader_id AS buyer, s.trader_id AS seller, s.micros - b.micros AS gap_micros,
    buyer = seller AS same_trader
FROM trades AS b JOIN trades AS s USING (instrument, quantity, price)
WHERE b.direction = 'BUY' AND s.direction = 'SELL' AND b.trade_id <> s.trade_id
    AND abs(gap_micros) <= 10000000
