WITH $bus,
texts AS (
    SELECT *, detail AS text FROM bus WHERE detail_type IN ('TradeExecuted', 'TradeEnriched')
),
$json_trades
SELECT trade_id, min(published_at) FILTER (detail_type = 'TradeExecuted') AS executed_at,
    min(published_at) FILTER (detail_type = 'TradeEnriched') AS enriched_at,
    epoch_us(enriched_at) - epoch_us(executed_at) AS lag_micros,
    CASE WHEN enriched_at IS NULL THEN 'NOT_ENRICHED' WHEN executed_at IS NULL THEN 'NO_EXECUTION'
        WHEN lag_micros >= 30000000 THEN 'LATE' ELSE 'ON_TIME' END AS status
FROM json_trades
WHERE trade_id <> ''
GROUP BY trade_id
