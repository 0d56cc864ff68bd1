WITH $bus,
texts AS (SELECT *, detail AS text FROM bus WHERE detail_type = 'TradeExecuted'),
$json_trades
SELECT event_id, published_at::DATE AS event_date,
    (row_number() OVER (PARTITION BY event_date ORDER BY published_at, event_id) - 1) // 100
        AS group_no,
    trade_id, instrument, coalesce(sector, 'UNKNOWN') AS sector,
    coalesce(currency, 'USD') AS currency, coalesce(exchange, 'UNKNOWN') AS listing_exchange,
    strftime(event_time, '%Y-%m-%dT%H:%M:%S.%fZ') AS timestamp_iso
FROM json_trades LEFT JOIN instruments ON instrument = instrument_code
WHERE CASE WHEN abs(raw_quantity * raw_price - 10000) < 1e-9
    -- So close to a power of ten, a greater product begins with 1 and has another digit besides 0.
    THEN regexp_matches((
        trim(regexp_replace(numbers['quantity'], '[eE].*|\D', '', 'g'), '0')::HUGEINT
        * trim(regexp_replace(numbers['price'], '[eE].*|\D', '', 'g'), '0')::HUGEINT
    )::VARCHAR, '^10*[1-9]')
    ELSE raw_quantity * raw_price > 10000 END
