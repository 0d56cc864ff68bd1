WITH $bus,
texts AS (
    SELECT *, detail AS text FROM bus WHERE detail_type IN ('TradeExecuted', 'TradeEnriched')
),
$json_trades
SELECT event_id, trade_id, (row_number() OVER trail)::INTEGER AS step_no, detail_type, published_at,
    epoch_us(published_at) - epoch_us(lag(published_at) OVER trail) AS gap_micros,
    CASE WHEN row_number() OVER same_type > 1 THEN 'REPEATED'
        WHEN detail_type = 'TradeEnriched' AND step_no = 1 THEN 'NO_PRIOR_EXECUTION'
        ELSE 'OK' END AS finding
FROM json_trades
WHERE trade_id <> ''
WINDOW trail AS (PARTITION BY trade_id ORDER BY published_at, detail_type DESC, event_id),
    same_type AS (PARTITION BY trade_id, detail_type ORDER BY published_at, event_id)
