WITH $lake
SELECT trade_id, instrument, trader_id, quantity, price, notional,
    if(price > 1000000, 'PRICE', 'NOTIONAL') AS basis, landed_at
FROM lake
WHERE price > 1000000 OR notional > 1000000
