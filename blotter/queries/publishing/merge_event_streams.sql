WITH texts AS (
    SELECT true AS is_submission, submitted_at AS sent_at, payload AS text FROM trade_submissions
    UNION ALL
    SELECT false, received_at, unnest(records).body FROM queue_batches
),
$json_trades,
logged(source, detail_type, sent_at, record_id) AS (
    SELECT 'investment.trading', 'TradeExecuted', sent_at, trade_id
    FROM json_trades WHERE is_submission AND producer_ok
    UNION ALL
    SELECT 'enrichment.trade', 'TradeEnriched', sent_at, trade_id
    FROM json_trades WHERE NOT is_submission AND instrument <> ''
    UNION ALL
    SELECT 'credit.assessment', 'CreditDecisionMade', submitted_at, application_id
    FROM credit_decisions
    WHERE decision IN ('APPROVED', 'REJECTED', 'REVIEW_REQUIRED')
        AND credit_score BETWEEN 300 AND 850
)
SELECT source, detail_type, make_timestamp(epoch_us(sent_at))::DATE AS event_date,
    count(*) AS event_count, count(DISTINCT record_id) AS record_count
FROM logged
GROUP BY ALL
