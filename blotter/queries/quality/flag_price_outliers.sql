WITH $lake
SELECT trade_id, instrument, price, landed_at,
    (price > 0 AND price < 1000000) IS NOT TRUE AS needs_review,
    CASE WHEN price IS NULL THEN 'MISSING' WHEN price <= 0 THEN 'TOO_LOW'
        WHEN price >= 1000000 THEN 'TOO_HIGH' END AS reason
FROM lake
