WITH $bus
SELECT event_id, published_at::DATE AS event_date,
    (DATE '2024-04-01' - event_date)::INTEGER AS age_days,
    CASE WHEN age_days <= 14 THEN 'HOT' WHEN age_days <= 90 THEN 'WARM'
        WHEN event_date >= '2017-04-01' THEN 'COLD' ELSE 'EXPIRED' END AS tier
FROM bus
