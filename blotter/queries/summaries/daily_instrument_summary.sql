WITH $lake
SELECT instrument, trade_date, sum(quantity) AS total_volume,
    sum(price)::DOUBLE / count(price) AS avg_price,
    max(price) AS high_price, min(price) AS low_price, count(*) AS trade_count,
    sum(if(direction = 'BUY', quantity, 0)) AS buy_volume,
    sum(if(direction = 'SELL', quantity, 0)) AS sell_volume
FROM lake
GROUP BY ALL
