WITH $queue_texts,
$json_trades
SELECT batch_id, record_no, message_id,
    CASE WHEN doc IS NULL THEN 'UNPARSABLE' WHEN NOT is_object THEN 'NOT_OBJECT'
        ELSE 'NO_INSTRUMENT' END AS reason,
    trade_id, text AS body
FROM json_trades
WHERE coalesce(instrument, '') = ''
