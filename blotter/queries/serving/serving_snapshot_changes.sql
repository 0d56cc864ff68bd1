WITH writes AS (
    SELECT *, unnest([TIMESTAMP '2024-02-15', TIMESTAMP '2024-03-15']) AS moment FROM serving_writes
),
items AS (
    SELECT * FROM writes
    WHERE epoch_us(logged_at) < epoch_us(moment)
    QUALIFY row_number() OVER (PARTITION BY moment, instrument, epoch_ms ORDER BY seq_no DESC) = 1
        AND NOT is_delete
)
SELECT instrument, epoch_ms,
    CASE WHEN o.seq_no IS NULL THEN 'INSERT' WHEN n.seq_no IS NULL THEN 'REMOVE' ELSE 'MODIFY' END
        AS change_type,
    o.trade_id AS old_trade_id, o.quantity AS old_quantity, o.price AS old_price,
    o.trader_id AS old_trader_id, o.processing_status AS old_status,
    n.trade_id AS new_trade_id, n.quantity AS new_quantity, n.price AS new_price,
    n.trader_id AS new_trader_id, n.processing_status AS new_status
FROM (SELECT * FROM items WHERE moment = '2024-02-15') AS o
FULL JOIN (SELECT * FROM items WHERE moment = '2024-03-15') AS n USING (instrument, epoch_ms)
WHERE (o.is_delete, o.trade_id, o.quantity, o.price, o.trader_id, o.processing_status)
    IS DISTINCT FROM
    (n.is_delete, n.trade_id, n.quantity, n.price, n.trader_id, n.processing_status)
