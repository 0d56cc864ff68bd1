WITH texts AS (SELECT detail AS text FROM bus_events WHERE detail_type = 'TradeExecuted'),
$json_trades,
trades AS (
    SELECT doc ->> '/instrument' AS instrument, trade_date,
        lenient_quantity AS quantity, lenient_price AS price
    FROM json_trades
    WHERE is_object
),
summary AS (
    SELECT instrument, trade_date, count(*) AS trade_count, sum(quantity) AS total_volume,
        avg(price) AS avg_price
    FROM trades
    GROUP BY instrument, trade_date
),
ranked AS (
    SELECT instrument AS code, trade_date AS day, row_number() OVER (
            ORDER BY sum(quantity) DESC NULLS LAST, instrument NULLS LAST, trade_date
        ) AS volume_rank,
        sum(quantity) AS ranked_volume, avg(price) AS ranked_avg_price
    FROM trades
    WHERE price > 100 AND date_trunc('month', trade_date) = DATE '2024-02-01'
    GROUP BY instrument, trade_date
    QUALIFY volume_rank <= 100
)
SELECT * EXCLUDE (code, day)
FROM summary LEFT JOIN ranked ON instrument IS NOT DISTINCT FROM code AND trade_date = day
