WITH $credit,
latest AS (
    SELECT * FROM credit
    WHERE application_id <> '' AND customer_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, application_id
        ORDER BY decided_at DESC, submitted_at DESC, decision DESC, credit_limit DESC
    ) = 1
)
SELECT customer_id, count(*) AS applications, count(*) FILTER (decision = 'APPROVED') AS approved,
    count(*) FILTER (decision = 'REVIEW_REQUIRED') AS in_review,
    coalesce(sum(credit_limit) FILTER (decision = 'APPROVED'), 0) AS total_limit,
    max(decided_at) AS last_decided_at
FROM latest
GROUP BY customer_id
