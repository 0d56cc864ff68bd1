WITH $lake,
named AS (
    SELECT 'INSTRUMENT' AS kind, instrument AS code, landed_at FROM lake
    UNION ALL
    SELECT 'TRADER', trader_id, landed_at FROM lake
),
known AS (
    SELECT 'INSTRUMENT' AS kind, instrument_code AS code FROM instruments
    UNION ALL
    SELECT 'TRADER', trader_id FROM traders
),
gaps AS (
    SELECT kind, code AS missing_code, count(*) AS trade_count, min(landed_at) AS first_landed,
        max(landed_at) AS last_landed
    FROM named ANTI JOIN known USING (kind, code)
    WHERE code IS NOT NULL
    GROUP BY ALL
)
SELECT gaps.*, code AS suggestion
FROM gaps LEFT JOIN known ON gaps.kind = known.kind AND code = translate(
    trim(missing_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
)
