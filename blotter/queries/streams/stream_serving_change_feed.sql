WITH outcomes AS (
    SELECT DISTINCT seq_no, instrument, epoch_ms,
        if(is_delete, NULL, struct_pack(trade_id, quantity, price, trader_id, processing_status))
            AS item
    FROM serving_writes
),
steps AS (
    SELECT *, lag(item) OVER (PARTITION BY instrument, epoch_ms ORDER BY seq_no) AS earlier
    FROM outcomes
)
SELECT seq_no, instrument, epoch_ms,
    CASE WHEN earlier IS NULL THEN 'INSERT' WHEN item IS NULL THEN 'REMOVE' ELSE 'MODIFY' END
        AS change_type,
    earlier.trade_id AS old_trade_id, earlier.price AS old_price,
    earlier.processing_status AS old_status, item.trade_id AS new_trade_id,
    item.price AS new_price, item.processing_status AS new_status
FROM steps
WHERE earlier IS DISTINCT FROM item
