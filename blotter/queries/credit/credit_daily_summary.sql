WITH $credit
SELECT coalesce(written_date, decided_at::DATE) AS decision_date, risk_category,
    count(*) AS decisions, count(*) FILTER (decision = 'APPROVED') AS approved,
    count(*) FILTER (decision = 'REJECTED') AS rejected,
    count(*) FILTER (decision = 'REVIEW_REQUIRED') AS review_required,
    approved / decisions AS approval_rate, avg(credit_score) AS avg_score,
    coalesce(sum(credit_limit) FILTER (decision = 'APPROVED'), 0) AS approved_limit
FROM credit
GROUP BY 1, 2
