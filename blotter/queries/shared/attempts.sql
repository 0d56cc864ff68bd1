attempts AS (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(attempted_at)) AS attempted_at)
    FROM delivery_attempts
),
deaths AS (
    SELECT event_id,
        (list(attempted_at ORDER BY attempted_at) FILTER (NOT succeeded))[3] AS dead_at,
        count(*) FILTER (NOT succeeded) AS failures,
        min(attempted_at) FILTER (succeeded) AS recovered_at
    FROM attempts
    GROUP BY event_id
    HAVING failures >= 3 AND (recovered_at IS NULL OR recovered_at > dead_at)
)
