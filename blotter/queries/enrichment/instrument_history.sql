WITH entries AS (
    SELECT instrument_code, sector, currency, exchange,
        make_timestamp(epoch_us(last_updated)) AS valid_from
    FROM instrument_updates
    WHERE last_updated IS NOT NULL
    QUALIFY update_id = max(update_id) OVER (PARTITION BY instrument_code, last_updated)
    UNION ALL
    SELECT instrument_code, sector, currency, exchange, NULL FROM instruments
),
changes AS (
    SELECT * FROM entries
    QUALIFY [sector, currency, exchange] IS DISTINCT FROM lag([sector, currency, exchange])
        OVER (PARTITION BY instrument_code ORDER BY valid_from NULLS FIRST)
)
SELECT instrument_code, (row_number() OVER history)::INTEGER AS version, sector, currency, exchange,
    valid_from, lead(valid_from) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY instrument_code ORDER BY valid_from NULLS FIRST)
