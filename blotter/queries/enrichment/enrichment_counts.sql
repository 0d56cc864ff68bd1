WITH $queue_texts,
$json_trades
SELECT batch_id, count(record_no) AS received, count(*) FILTER (instrument <> '') AS enriched,
    received - enriched AS failed,
    count(*) FILTER (instrument <> '' AND instrument_code IS NULL) AS defaulted
FROM queue_batches
LEFT JOIN json_trades USING (batch_id)
LEFT JOIN instruments ON instrument = instrument_code
GROUP BY batch_id
