WITH $lake
SELECT trader_id, trade_date, count(*) AS trades_count, sum(quantity) AS total_quantity,
    sum(notional) AS total_value, count(DISTINCT instrument) AS instruments_traded
FROM lake
GROUP BY ALL
