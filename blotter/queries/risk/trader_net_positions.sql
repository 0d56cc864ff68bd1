WITH $lake,
trades AS (
    SELECT DISTINCT trade_id, trader_id, instrument, "timestamp", quantity, direction, trade_date
    FROM lake
    WHERE trade_id IS NOT NULL AND trader_id IS NOT NULL AND instrument IS NOT NULL
        AND trade_date IS NOT NULL AND quantity > 0 AND direction IN ('BUY', 'SELL')
),
days AS (
    SELECT trader_id, instrument, trade_date, sum(if(direction = 'BUY', quantity, 0)) AS bought,
        sum(if(direction = 'SELL', quantity, 0)) AS sold,
        sum(bought - sold) OVER (PARTITION BY trader_id, instrument ORDER BY trade_date)
            AS net_position
    FROM trades
    GROUP BY trader_id, instrument, trade_date
)
SELECT *, max(abs(net_position)) OVER (PARTITION BY trader_id, instrument ORDER BY trade_date)
    AS peak_position
FROM days
