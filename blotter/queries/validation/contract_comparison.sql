WITH texts AS (SELECT submitted_at, payload AS text FROM trade_submissions),
$json_trades,
$published_faults
SELECT make_timestamp(epoch_us(submitted_at))::DATE AS submission_date, producer_ok, ingest_ok,
    len(faults) = 0 AS published_ok, count(*) AS trade_count
FROM published_faults
GROUP BY ALL
