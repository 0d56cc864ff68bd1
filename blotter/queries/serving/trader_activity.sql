WITH $lake
SELECT trader_id,
    row_number() OVER (
        PARTITION BY trader_id
        ORDER BY event_time DESC, trade_id DESC, instrument DESC, direction DESC, quantity DESC,
            price DESC
    )::INTEGER AS recency,
    event_time, trade_id, instrument, direction, quantity, price
FROM lake
WHERE trader_id IS NOT NULL AND event_time > '2024-03-02' AND event_time <= '2024-04-01'
QUALIFY recency <= 20
