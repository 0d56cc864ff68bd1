WITH $lake
SELECT trade_id, trader_id, landed_at, notional, name AS trader_name, team, authorization_level,
    max_trade_limit, notional > max_trade_limit AS over_limit
FROM lake LEFT JOIN traders USING (trader_id)
