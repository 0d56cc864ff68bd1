WITH items AS (
    SELECT *
    FROM serving_writes
    WHERE epoch_ms > epoch_ms(TIMESTAMP '2024-03-02')
    QUALIFY row_number() OVER (PARTITION BY instrument, epoch_ms ORDER BY seq_no DESC) = 1
)
SELECT trader_id, epoch_ms, instrument,
    row_number() OVER (PARTITION BY trader_id ORDER BY epoch_ms DESC, instrument) AS recency,
    seq_no, trade_id, quantity, price, processing_status
FROM items
WHERE NOT is_delete AND trader_id <> ''
