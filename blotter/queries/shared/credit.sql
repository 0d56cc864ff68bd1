credit AS (
    SELECT DISTINCT *,
        CASE WHEN "timestamp" >= '0001' AND regexp_full_match("timestamp",
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
            THEN try_cast("timestamp"[:10] AS DATE) END AS written_date,
        make_timestamp(epoch_us(CASE WHEN written_date IS NULL THEN submitted_at ELSE try_cast(
            "timestamp" || if(regexp_matches("timestamp"[20:], '[Z+-]'), '', 'Z') AS TIMESTAMPTZ
        ) END)) AS decided_at
    FROM credit_decisions
    WHERE decision IN ('APPROVED', 'REJECTED', 'REVIEW_REQUIRED')
        AND credit_score BETWEEN 300 AND 850
)
