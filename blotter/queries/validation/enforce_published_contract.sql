WITH $bus,
texts AS (
    SELECT event_id, detail_type, detail AS text
    FROM bus WHERE detail_type IN ('TradeExecuted', 'TradeEnriched')
),
$json_trades,
$published_faults,
judged AS (
    SELECT event_id, detail_type, list_filter(faults, lambda k: detail_type = 'TradeExecuted'
        OR k NOT IN ('enrichment_timestamp', 'enrichment_run_id')) AS bad_keys
    FROM published_faults
)
SELECT event_id, detail_type, len(bad_keys) = 0 AS accepted, bad_keys FROM judged
