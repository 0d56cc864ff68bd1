WITH $lake,
judged AS (
    SELECT landed_at::DATE AS landing_date,
        (trade_id <> '' AND instrument <> '' AND notional IS NOT NULL AND trader_id <> ''
            AND direction <> '') IS NOT TRUE AS required_fields,
        (price > 0 AND price < 1000000) IS NOT TRUE AS price_range,
        (quantity >= 1) IS NOT TRUE AS quantity_minimum,
        (direction IN ('BUY', 'SELL')) IS NOT TRUE AS direction_value,
        trade_date IS NULL AS timestamp_readable,
        (trade_id <> '' AND count(*) OVER (PARTITION BY trade_id) > 1) IS TRUE AS duplicate_id
    FROM lake
)
SELECT landing_date, rule_name, count(*) AS checked, count(*) FILTER (fails) AS failed
FROM (UNPIVOT judged ON COLUMNS(* EXCLUDE landing_date) INTO NAME rule_name VALUE fails)
GROUP BY ALL
