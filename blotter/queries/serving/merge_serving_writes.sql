SELECT instrument, epoch_ms, seq_no, trade_id, quantity, price, trader_id, processing_status
FROM serving_writes
WHERE epoch_ms > epoch_ms(TIMESTAMP '2024-03-02')
QUALIFY row_number() OVER (PARTITION BY instrument, epoch_ms ORDER BY seq_no DESC) = 1
    AND NOT is_delete
