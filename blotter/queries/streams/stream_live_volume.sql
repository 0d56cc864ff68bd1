WITH $lake
SELECT instrument, time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start,
    window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS trade_count,
    sum(quantity) AS total_volume
FROM lake
WHERE event_time IS NOT NULL
GROUP BY instrument, window_start
