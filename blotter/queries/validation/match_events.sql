WITH $bus,
texts AS (SELECT *, detail AS text FROM bus),
$json_trades
SELECT event_id, 'high_value' AS rule_name, published_at FROM json_trades
WHERE source = 'investment.trading' AND detail_type = 'TradeExecuted' AND raw_price > 1000000
UNION ALL
SELECT event_id, 'credit_watch', published_at FROM json_trades
WHERE source = 'credit.assessment' AND strings['decision'] IN ('REJECTED', 'REVIEW_REQUIRED')
    AND numbers['credit_score']::DOUBLE >= 600 AND numbers['credit_score']::DOUBLE < 700
UNION ALL
SELECT event_id, 'foreign_currency', published_at FROM json_trades
WHERE detail_type = 'TradeEnriched' AND (doc ->> '/instrument_metadata/currency') IN ('GBP', 'EUR')
