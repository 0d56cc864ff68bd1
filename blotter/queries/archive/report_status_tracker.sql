WITH $lake,
$bus,
texts AS (SELECT published_at, detail AS text FROM bus WHERE detail_type = 'ReportDownloaded'),
$json_trades,
reports AS (
    SELECT bank, trade_date, count(*) AS trade_count, max(landed_at) AS last_landed
    FROM lake JOIN traders USING (trader_id)
    WHERE bank <> '' AND trade_date IS NOT NULL
    GROUP BY ALL
)
SELECT reports.*, count(published_at) AS download_count, max(published_at) AS last_download,
    CASE WHEN download_count = 0 THEN 'PENDING' WHEN last_landed > last_download THEN 'STALE'
        ELSE 'CURRENT' END AS status
FROM reports
LEFT JOIN documents ON bank = strings['bank'] AND trade_date::VARCHAR = strings['report_date']
GROUP BY bank, trade_date, trade_count, last_landed
