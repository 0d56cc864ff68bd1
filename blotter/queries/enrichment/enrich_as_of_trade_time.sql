WITH $lake,
$dated_items
SELECT trade_id, instrument, event_time, update_id, coalesce(sector, 'UNKNOWN') AS sector,
    coalesce(currency, 'USD') AS currency, coalesce(items.exchange, 'UNKNOWN') AS listing_exchange,
    market_cap
FROM lake ASOF LEFT JOIN items ON instrument = instrument_code AND event_time >= since
WHERE instrument <> '' AND event_time IS NOT NULL
