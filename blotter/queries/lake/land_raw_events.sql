WITH $bus
SELECT CASE detail_type WHEN 'TradeExecuted' THEN 'trades' WHEN 'CreditDecisionMade' THEN 'credit'
        ELSE 'other' END AS domain,
    strftime(published_at, '%Y') AS year, strftime(published_at, '%m') AS month,
    strftime(published_at, '%d') AS day, count(*) AS row_count,
    count(DISTINCT event_id) AS event_count,
    sum(strlen(coalesce(detail, '')))::BIGINT AS payload_bytes
FROM deliveries
GROUP BY ALL
