deliveries AS (
    SELECT * REPLACE (make_timestamp(epoch_us(published_at)) AS published_at) FROM bus_events
),
bus AS (SELECT DISTINCT * FROM deliveries)
