-- Reads a table "texts" whose column "text" holds JSON trades.
documents AS (
    SELECT *, CASE WHEN json_valid(text) THEN text::JSON END AS doc,
        coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
        CASE WHEN is_object THEN json_keys(doc) ELSE [] END AS keys,
        map(keys, list_transform(keys, lambda k: CASE json_type(doc, '/' || k)
            WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number'
            WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number'
            ELSE lower(json_type(doc, '/' || k)) END)) AS types,
        map(keys, list_transform(keys, lambda k:
            if(types[k] = 'string', doc ->> ('/' || k), NULL))) AS strings,
        map(keys, list_transform(keys, lambda k:
            if(types[k] = 'number', doc ->> ('/' || k), NULL))) AS numbers
    FROM texts
),
json_fields AS (
    SELECT *, strings['trade_id'] AS trade_id, strings['instrument'] AS instrument,
        strings['trader_id'] AS trader_id, strings['direction'] AS direction,
        strings['timestamp'] AS time_text,
        numbers['quantity']::DOUBLE AS raw_quantity, numbers['price']::DOUBLE AS raw_price,
        try_cast(numbers['quantity'] AS DECIMAL(18, 4)) AS quantity,
        try_cast(numbers['price'] AS DECIMAL(18, 4)) AS price
    FROM documents
),
json_trades AS (
    SELECT *,
        coalesce(quantity, try_cast(
            regexp_extract(strings['quantity'], '^-?\d+(\.\d+)?\z') AS DECIMAL(18, 4)
        )) AS lenient_quantity,
        coalesce(price, try_cast(
            regexp_extract(strings['price'], '^-?\d+(\.\d+)?\z') AS DECIMAL(18, 4)
        )) AS lenient_price,
        CASE WHEN time_text >= '0001' AND regexp_full_match(time_text,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
            || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
            THEN try_cast(time_text[:10] AS DATE) END AS trade_date,
        CASE WHEN trade_date IS NOT NULL THEN make_timestamp(epoch_us(try_cast(
            time_text || if(regexp_matches(time_text[20:], '[Z+-]'), '', 'Z') AS TIMESTAMPTZ
        ))) END AS event_time,
        coalesce(
            list_sort(list_filter(keys, lambda k: k <> 'timestamp')) = [
                'direction', 'exchange', 'instrument', 'price', 'quantity', 'trade_id', 'trader_id'
            ]
            AND starts_with(trade_id, 'TRD') AND raw_quantity > 0 AND raw_price > 0
            AND direction IN ('BUY', 'SELL'), false) AS producer_ok,
        coalesce(
            regexp_full_match(trade_id, 'TRD[0-9]{10}')
            AND regexp_full_match(trader_id, 'TRD[0-9]{3}')
            AND length(instrument) BETWEEN 1 AND 10 AND direction IN ('BUY', 'SELL')
            AND raw_quantity >= 1 AND raw_price >= 0.01
            AND coalesce(types['exchange'], 'string') = 'string'
            AND coalesce(types['timestamp'], 'string') = 'string', false) AS ingest_ok
    FROM json_fields
)
