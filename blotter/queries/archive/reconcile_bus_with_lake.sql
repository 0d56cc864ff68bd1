WITH $bus,
texts AS (SELECT *, detail AS text FROM bus WHERE detail_type = 'TradeExecuted'),
$json_trades,
latest AS (
    SELECT *, count(*) OVER (PARTITION BY trade_id) AS bus_count
    FROM json_trades
    WHERE trade_id <> ''
    QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY published_at DESC, event_id DESC) = 1
)
SELECT trade_id, event_id, bus_count, count(landed_at) AS lake_count,
    count(landed_at) FILTER ((b.instrument, b.direction, b.quantity, b.price)
        IS NOT DISTINCT FROM (r.instrument, r.direction, r.quantity, r.price)) AS agreeing_count,
    CASE WHEN lake_count = 0 THEN 'MISSING' WHEN agreeing_count < lake_count THEN 'DIFFERENT'
        WHEN lake_count > 1 THEN 'DUPLICATED' ELSE 'MATCHED' END AS status
FROM latest AS b LEFT JOIN raw_trades AS r USING (trade_id)
GROUP BY trade_id, event_id, bus_count
