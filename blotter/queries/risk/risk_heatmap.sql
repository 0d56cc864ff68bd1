WITH $lake,
judged AS (
    SELECT coalesce(sector, 'UNKNOWN') AS sector, trade_date, notional,
        (price > 0 AND price < 1000000) IS NOT TRUE AS outlier,
        (notional > max_trade_limit) IS TRUE AS over_limit
    FROM lake
    LEFT JOIN instruments ON instrument = instrument_code
    LEFT JOIN traders USING (trader_id)
)
SELECT sector, trade_date, count(*) AS trade_count, count(*) FILTER (outlier) AS outlier_count,
    count(*) FILTER (over_limit) AS over_limit_count,
    count(*) FILTER (outlier OR over_limit) AS risky_count,
    coalesce(sum(notional) FILTER (outlier OR over_limit), 0) AS risky_notional
FROM judged
GROUP BY ALL
