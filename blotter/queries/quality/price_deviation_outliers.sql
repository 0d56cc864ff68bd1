WITH $lake,
priced AS (SELECT * FROM lake WHERE price > 0),
days AS (
    SELECT instrument, trade_date, count(*) AS day_trades,
        list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM priced
    GROUP BY instrument, trade_date
)
SELECT trade_id, instrument, trade_date, price, median_price, day_trades,
    price::DOUBLE / median_price AS price_ratio
FROM priced JOIN days USING (instrument, trade_date)
WHERE day_trades >= 5 AND abs(price - median_price)::DECIMAL(24, 4) * 20 > median_price
