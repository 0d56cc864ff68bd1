WITH RECURSIVE $lake,
links AS (
    SELECT DISTINCT instrument, b.event_time::DATE AS ring_date,
        unnest([b.trader_id, s.trader_id]) AS trader_id, unnest([s.trader_id, b.trader_id]) AS other
    FROM lake AS b JOIN lake AS s USING (instrument, quantity, price)
    WHERE b.direction = 'BUY' AND s.direction = 'SELL' AND b.trader_id <> s.trader_id
        AND quantity > 0 AND price > 0
        AND abs(epoch_us(s.event_time) - epoch_us(b.event_time)) <= 10000000
),
reached AS (
    SELECT * FROM links
    UNION
    SELECT r.instrument, r.ring_date, r.trader_id, l.other
    FROM reached AS r
    JOIN links AS l
        ON l.instrument = r.instrument AND l.ring_date = r.ring_date AND l.trader_id = r.other
)
SELECT instrument, ring_date, trader_id, min(other) AS ring_id, count(*) AS ring_size
FROM reached
GROUP BY ALL
HAVING ring_size >= 3
