WITH $lake
SELECT trade_id, instrument, quantity, price, landed_at, lake.exchange AS trade_exchange,
    instrument_code IS NOT NULL AS matched, coalesce(sector, 'UNKNOWN') AS sector,
    coalesce(currency, 'USD') AS currency,
    coalesce(instruments.exchange, 'UNKNOWN') AS listing_exchange, market_cap, industry
FROM lake LEFT JOIN instruments ON instrument = instrument_code
WHERE instrument <> ''
