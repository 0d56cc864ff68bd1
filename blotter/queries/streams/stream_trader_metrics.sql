WITH $lake
SELECT trader_id, trade_date, count(*) AS trades_count, sum(notional) AS total_value,
    count(DISTINCT instrument) AS instruments_traded,
    count(*) FILTER (notional > max_trade_limit) AS limit_breaches
FROM lake LEFT JOIN traders USING (trader_id)
WHERE trader_id IS NOT NULL AND trade_date IS NOT NULL
GROUP BY ALL
