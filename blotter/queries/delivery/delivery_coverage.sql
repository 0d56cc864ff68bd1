WITH $attempts,
$bus,
states AS (
    SELECT event_id, bool_or(succeeded) AS arrived, count(*) AS tries FROM attempts GROUP BY ALL
)
SELECT source, published_at::DATE AS event_date, count(*) AS event_count,
    count(*) FILTER (arrived) AS delivered,
    count(*) FILTER (NOT arrived AND tries < 3) AS awaiting_retry,
    count(*) FILTER (NOT arrived AND tries >= 3) AS dead,
    count(*) FILTER (tries IS NULL) AS never_attempted
FROM bus LEFT JOIN states USING (event_id)
GROUP BY ALL
