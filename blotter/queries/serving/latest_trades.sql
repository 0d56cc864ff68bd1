WITH $lake
SELECT instrument,
    row_number() OVER (
        PARTITION BY instrument
        ORDER BY event_time DESC, trade_id DESC, quantity DESC, price DESC, trader_id DESC
    )::INTEGER AS recency,
    event_time, trade_id, quantity, price, trader_id
FROM lake
WHERE instrument IS NOT NULL AND event_time IS NOT NULL
QUALIFY recency <= 10
