WITH $bus,
texts AS (SELECT *, published_at::DATE AS event_date, detail AS text FROM deliveries),
$json_trades,
placed AS (
    SELECT *, CASE WHEN event_date >= DATE '2024-01-02' THEN 'active'
        WHEN event_date >= DATE '2017-04-01' THEN 'compliance'
        WHEN instrument = 'ZQ0HX' THEN 'held' ELSE 'deleted' END AS place
    FROM json_trades
)
SELECT event_date, source, count(*) FILTER (place = 'active') AS active_rows,
    count(*) FILTER (place IN ('compliance', 'held')) AS compliance_rows,
    count(*) FILTER (place = 'held') AS held_rows,
    count(*) FILTER (place = 'deleted') AS deleted_rows,
    coalesce(sum(strlen(detail)) FILTER (place <> 'deleted'), 0)::BIGINT AS kept_bytes
FROM placed
GROUP BY event_date, source
