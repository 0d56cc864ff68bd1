WITH $bus,
sized AS (
    SELECT event_id, source, date_trunc('second', published_at) AS second,
        strlen(coalesce(detail, '')) AS size, count(*) AS copies
    FROM deliveries
    GROUP BY ALL
),
rated AS (SELECT *, count(*) OVER (PARTITION BY source, second) AS rate FROM sized)
SELECT source, second::DATE AS event_date, count(*) AS event_count,
    sum(copies - 1)::BIGINT AS redeliveries, sum(size)::BIGINT AS payload_bytes,
    max(size) AS largest_payload, max(rate) AS peak_per_second,
    first(second ORDER BY rate DESC, second) AS peak_at
FROM rated
GROUP BY ALL
