WITH $lake
SELECT coalesce(nullif(bank, ''), 'UNKNOWN') AS bank, trade_date, count(*) AS trades_count,
    sum(quantity) AS total_quantity, sum(notional) AS total_value,
    count(DISTINCT instrument) AS instruments_traded
FROM lake LEFT JOIN traders USING (trader_id)
WHERE trade_date IS NOT NULL
GROUP BY 1, 2
