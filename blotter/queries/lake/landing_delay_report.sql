WITH $lake,
delays AS (
    SELECT exchange, trade_date, epoch_us(landed_at) - epoch_us(event_time) AS delay
    FROM lake WHERE event_time IS NOT NULL
)
SELECT exchange, trade_date, count(*) AS trade_count, count(*) FILTER (delay < 0) AS early_count,
    count(*) FILTER (delay >= 30000000) AS missed_goal_count,
    count(*) FILTER (delay >= 86400000000) AS over_day_count,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS p50_micros,
    list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_micros, max(delay) AS max_micros
FROM delays
GROUP BY exchange, trade_date
