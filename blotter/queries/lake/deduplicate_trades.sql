WITH $lake
SELECT trade_id, instrument, quantity, price, trader_id, "timestamp" AS trade_timestamp, direction,
    landed_at, count(*) OVER trade AS copies,
    count(DISTINCT (instrument, quantity, price, trader_id, "timestamp", direction)) OVER trade
        AS versions
FROM lake
WHERE trade_id <> ''
WINDOW trade AS (PARTITION BY trade_id)
QUALIFY row_number() OVER (
    trade ORDER BY landed_at, instrument NULLS FIRST, quantity NULLS FIRST, price NULLS FIRST,
        trader_id NULLS FIRST, "timestamp" NULLS FIRST, direction NULLS FIRST
) = 1
