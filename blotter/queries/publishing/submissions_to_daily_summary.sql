WITH texts AS (SELECT submitted_at, payload AS text FROM trade_submissions),
$json_trades
SELECT instrument,
    if(time_text IS NULL, make_timestamp(epoch_us(submitted_at))::DATE, trade_date) AS trade_date,
    coalesce(sector, 'UNKNOWN') AS sector, coalesce(currency, 'USD') AS currency,
    sum(quantity) AS total_volume, sum(price)::DOUBLE / count(price) AS avg_price,
    count(*) AS trade_count
FROM json_trades LEFT JOIN instruments ON instrument = instrument_code
WHERE producer_ok AND ingest_ok AND raw_price <= 1000000
GROUP BY 1, 2, 3, 4
