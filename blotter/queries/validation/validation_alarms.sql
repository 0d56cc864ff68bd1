WITH $bus,
texts AS (SELECT *, coalesce(detail, '{}') AS text FROM bus WHERE detail_type = 'TradeExecuted'),
$json_trades,
hours AS (
    SELECT date_trunc('hour', published_at) AS hour_start, count(*) AS checked,
        count(*) FILTER (NOT ingest_ok) AS dead_letters, count(*) FILTER (doc IS NULL) AS errors
    FROM json_trades
    GROUP BY hour_start
)
SELECT *, sum(dead_letters) OVER (
        ORDER BY hour_start RANGE BETWEEN INTERVAL 335 HOURS PRECEDING AND CURRENT ROW
    )::BIGINT AS depth,
    depth > 0 AS dead_letter_alarm, 100 * errors > checked AS error_alarm
FROM hours
