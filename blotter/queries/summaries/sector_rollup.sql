WITH $lake,
described AS (
    SELECT date_trunc('month', trade_date)::DATE AS trade_month,
        coalesce(currency, 'USD') AS currency, coalesce(sector, 'UNKNOWN') AS sector, industry,
        quantity, notional, trader_id
    FROM lake LEFT JOIN instruments ON instrument = instrument_code
    WHERE instrument <> '' AND trade_date IS NOT NULL
)
SELECT trade_month, currency,
    CASE grouping(sector, industry) WHEN 0 THEN 'INDUSTRY' WHEN 1 THEN 'SECTOR' ELSE 'CURRENCY' END
        AS rollup_level,
    sector, industry, count(*) AS trade_count, sum(quantity) AS total_volume,
    sum(notional) AS total_value, count(DISTINCT trader_id) AS active_traders
FROM described
GROUP BY trade_month, currency, ROLLUP (sector, industry)
