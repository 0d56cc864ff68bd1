WITH $bus,
texts AS (SELECT detail_type, published_at, detail AS text FROM bus WHERE detail_type IS NOT NULL),
$json_trades,
shapes AS (
    SELECT detail_type, list_sort(list_transform(keys, lambda k: k || ':' || types[k])) AS entries,
        count(*) AS event_count, min(published_at) AS first_seen, max(published_at) AS last_seen
    FROM json_trades WHERE is_object
    GROUP BY ALL
),
versions AS (
    SELECT *, coalesce(array_to_string(entries, ','), '') AS shape,
        row_number() OVER (PARTITION BY detail_type ORDER BY first_seen, shape)::INTEGER AS version
    FROM shapes
)
SELECT detail_type, shape, version, event_count, first_seen, last_seen,
    NOT list_has_all(entries, first_value(entries) OVER (
        PARTITION BY detail_type ORDER BY event_count DESC, version
    )) AS breaking
FROM versions
