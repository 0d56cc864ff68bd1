WITH $lake,
days AS (
    SELECT trade_date, count(*) AS trade_count,
        count(*) - count(*) FILTER (price > 0 AND price < 1000000) AS bad_count,
        if(bad_count * 20 > trade_count, 'HELD', 'RELEASED') AS status
    FROM lake WHERE trade_date IS NOT NULL
    GROUP BY trade_date
),
volumes AS (
    SELECT trade_date, instrument, sum(quantity) AS volume
    FROM lake
    WHERE price > 0 AND price < 1000000 AND instrument IS NOT NULL AND quantity IS NOT NULL
    GROUP BY ALL
)
SELECT days.*, sum(volume) AS total_volume,
    first(instrument ORDER BY volume DESC, instrument) AS top_instrument
FROM days LEFT JOIN volumes ON days.trade_date = volumes.trade_date AND status = 'RELEASED'
GROUP BY ALL
