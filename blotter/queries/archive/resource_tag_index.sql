WITH $bus,
tags AS (SELECT unnest(list_distinct(resources)) AS resource, event_id, published_at FROM bus)
SELECT resource, published_at::DATE AS event_date, count(*) AS event_count,
    first(event_id ORDER BY published_at, event_id) AS first_event_id,
    last(event_id ORDER BY published_at, event_id) AS last_event_id
FROM tags
GROUP BY ALL
