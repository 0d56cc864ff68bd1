WITH $lake,
alive AS (
    SELECT *, epoch_us(event_time) // 1000 AS epoch_ms
    FROM lake
    WHERE instrument <> '' AND event_time > '2024-03-02' AND event_time <= '2024-04-01'
)
SELECT instrument, epoch_ms, trade_id, quantity, price, trader_id,
    count(*) OVER item - 1 AS overwritten
FROM alive
WINDOW item AS (PARTITION BY instrument, epoch_ms)
QUALIFY row_number() OVER (
    item ORDER BY landed_at DESC, trade_id DESC, quantity DESC, price DESC, trader_id DESC
) = 1
