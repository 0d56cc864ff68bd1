lake AS (
    SELECT * REPLACE (make_timestamp(epoch_us(landed_at)) AS landed_at),
        CASE WHEN "timestamp" >= '0001' AND regexp_full_match("timestamp",
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
            || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
            THEN try_cast("timestamp"[:10] AS DATE) END AS trade_date,
        CASE WHEN trade_date IS NOT NULL THEN make_timestamp(epoch_us(try_cast(
            "timestamp" || if(regexp_matches("timestamp"[20:], '[Z+-]'), '', 'Z') AS TIMESTAMPTZ
        ))) END AS event_time,
        quantity::DECIMAL(19, 4) * price AS notional
    FROM raw_trades
)
