WITH $bus,
texts AS (
    SELECT event_id, published_at, detail AS text
    FROM bus WHERE detail_type = 'TradeExecuted' AND published_at < '2024-03-15'
),
$json_trades,
restored AS (
    SELECT * FROM json_trades
    WHERE ingest_ok
    QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY published_at DESC, event_id DESC) = 1
)
SELECT instrument, trade_date, sum(quantity) AS total_volume,
    sum(price)::DOUBLE / count(price) AS avg_price,
    count(*) AS trade_count
FROM restored
GROUP BY ALL
