WITH $lake
SELECT instrument, trade_date, sum(quantity) AS total_volume,
    sum(price)::DOUBLE / count(price) AS avg_price,
    row_number() OVER (
        ORDER BY total_volume DESC NULLS LAST, instrument NULLS LAST, trade_date
    )::INTEGER AS volume_rank
FROM lake
WHERE trade_date BETWEEN '2024-02-01' AND '2024-02-29' AND price > 100
GROUP BY instrument, trade_date
QUALIFY volume_rank <= 100
