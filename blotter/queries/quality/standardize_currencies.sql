WITH tidied AS (
    SELECT *,
        translate(trim(coalesce(currency, ''), ' '),
            'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS capitals
    FROM instrument_updates
)
SELECT update_id, instrument_code, currency AS raw_currency,
    CASE WHEN capitals IN ('', '$') THEN 'USD' WHEN capitals = '£' THEN 'GBP'
        WHEN capitals = '€' THEN 'EUR' WHEN regexp_full_match(capitals, '[A-Z]{3}') THEN capitals
        END AS currency_code,
    CASE WHEN capitals = '' THEN 'DEFAULTED' WHEN currency_code IS NULL THEN 'INVALID'
        WHEN currency_code = currency THEN 'UNCHANGED' ELSE 'REFORMATTED' END AS status
FROM tidied
