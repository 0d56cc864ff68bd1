WITH $attempts,
stays AS (SELECT *, dead_at + INTERVAL 14 DAY AS expiry FROM deaths),
moves AS (
    SELECT dead_at::DATE AS queue_date, 'entered' AS kind FROM stays
    UNION ALL
    SELECT least(recovered_at, expiry)::DATE, if(recovered_at < expiry, 'replayed', 'expired')
    FROM stays
),
days AS (
    SELECT queue_date, count(*) FILTER (kind = 'entered') AS entered,
        count(*) FILTER (kind = 'replayed') AS replayed,
        count(*) FILTER (kind = 'expired') AS expired
    FROM moves
    GROUP BY queue_date
)
SELECT *, (sum(entered - replayed - expired) OVER (ORDER BY queue_date))::BIGINT AS depth FROM days
