WITH $bus,
texts AS (SELECT *, detail AS text FROM bus WHERE detail_type = 'TradeEnriched'),
$json_trades,
$dated_items,
letters AS (SELECT 'abcdefghijklmnopqrstuvwxyz' AS small, upper(small) AS capital),
states AS (
    SELECT instrument_code, since, sector, currency, exchange FROM items
    UNION ALL
    SELECT DISTINCT instrument_code, TIMESTAMP '-infinity', NULL, NULL, NULL
    FROM instrument_updates ANTI JOIN instruments USING (instrument_code)
),
periods AS (
    SELECT instrument_code, until, unnest(['sector', 'currency', 'exchange']) AS held_field,
        unnest([
            coalesce(sector, 'UNKNOWN'), coalesce(currency, 'USD'), coalesce(exchange, 'UNKNOWN')
        ]) AS held_value
    FROM (
        SELECT *, lead(since) OVER (PARTITION BY instrument_code ORDER BY since) AS until
        FROM states
    )
),
fields AS (
    SELECT event_id, published_at, instrument, doc,
        unnest(['sector', 'currency', 'exchange']) AS field,
        unnest([
            coalesce(sector, 'UNKNOWN'), coalesce(currency, 'USD'), coalesce(exchange, 'UNKNOWN')
        ]) AS in_force
    FROM json_trades ASOF LEFT JOIN items ON instrument = instrument_code AND published_at >= since
),
wrong AS (
    SELECT event_id, published_at, instrument, field,
        if(json_type(doc, '/instrument_metadata/' || field) = 'VARCHAR',
            doc ->> ('/instrument_metadata/' || field), NULL) AS published_value,
        if(instrument <> '', in_force, NULL) AS expected_value,
        translate(trim(published_value, ' '), small, capital) AS tidied
    FROM fields, letters
    WHERE (tidied = translate(trim(expected_value, ' '), small, capital)) IS NOT TRUE
),
held AS (SELECT *, translate(trim(held_value, ' '), small, capital) AS value FROM periods, letters)
SELECT event_id, published_at, instrument, field, published_value, expected_value,
    CASE WHEN published_value IS NULL OR expected_value IS NULL THEN 'MISSING'
        WHEN min(until) <= published_at THEN 'STALE'
        WHEN count(value) > 0 THEN 'NOT_YET_VALID' ELSE 'NEVER_HELD' END AS finding,
    max(until) FILTER (until <= published_at) AS superseded_at
FROM wrong LEFT JOIN held ON instrument = instrument_code AND field = held_field AND tidied = value
GROUP BY event_id, published_at, instrument, field, published_value, expected_value
