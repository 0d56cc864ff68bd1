WITH $lake,
measured AS (
    SELECT exchange, unnest(['quantity', 'price', 'notional']) AS measure,
        unnest([quantity, price, notional]) AS value
    FROM lake
)
SELECT exchange, measure,
    CASE WHEN value IS NULL THEN 'MISSING' WHEN value < 0 THEN 'NEGATIVE'
        WHEN value = 0 THEN 'ZERO' ELSE 'POSITIVE' END AS value_kind,
    if(value > 0, length(ltrim(replace(value::VARCHAR, '.', ''), '0')) - 9, NULL)::INTEGER
        AS magnitude,
    count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY exchange, measure) AS share
FROM measured
GROUP BY 1, 2, 3, 4
