WITH texts AS (SELECT file_name, line_no, line_text AS text FROM trade_lines),
$json_trades
SELECT file_name, line_no, doc ->> 'trade_id' AS trade_id, doc ->> 'instrument' AS instrument,
    doc ->> 'trader_id' AS trader_id, doc ->> 'direction' AS direction,
    lenient_quantity AS quantity, lenient_price AS price, event_time,
    strftime(event_time, '%Y-%m-%dT%H:%M:%S.%fZ') AS timestamp_iso, trade_date,
    CASE WHEN lenient_quantity IS NULL THEN 'quantity' WHEN lenient_price IS NULL THEN 'price'
        WHEN event_time IS NULL THEN 'timestamp' END AS error
FROM json_trades
WHERE is_object
