WITH $bus
SELECT event_id, row_number() OVER (ORDER BY published_at, event_id) AS replay_no, source,
    detail_type, detail, published_at
FROM bus
WHERE published_at >= '2024-02-01' AND published_at < '2024-03-01'
    AND source IN ('investment.trading', 'credit.assessment')
