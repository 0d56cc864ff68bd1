WITH texts AS (SELECT event_id, source, detail_type, detail AS text FROM bus_events),
$json_trades
SELECT event_id, unnest(['archive'] || CASE
    WHEN detail_type IS DISTINCT FROM 'TradeExecuted' THEN []
    WHEN NOT ingest_ok THEN ['dead_letter']
    WHEN source <> 'investment.trading' THEN []
    WHEN raw_price > 1000000 THEN ['fraud_review', 'alerts']
    ELSE ['batch'] END) AS target
FROM json_trades
