WITH $lake
SELECT instrument, date_trunc('hour', event_time) AS bar_start,
    first(price ORDER BY event_time, trade_id NULLS FIRST, price) AS open_price,
    max(price) AS high_price, min(price) AS low_price,
    last(price ORDER BY event_time, trade_id NULLS FIRST, price) AS close_price,
    sum(quantity) AS volume, count(*) AS trade_count, sum(notional)::DOUBLE / volume AS vwap
FROM lake
WHERE instrument IS NOT NULL AND event_time IS NOT NULL AND quantity > 0 AND price > 0
GROUP BY instrument, bar_start
