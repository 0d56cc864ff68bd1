WITH $credit,
opened AS (
    SELECT application_id, min(decided_at) AS opened_at
    FROM credit WHERE decision = 'REVIEW_REQUIRED' AND application_id <> ''
    GROUP BY ALL
)
SELECT opened.*, decided_at AS closed_at, coalesce(decision, 'OPEN') AS outcome,
    epoch_us(decided_at) - epoch_us(opened_at) AS wait_micros
FROM opened
LEFT JOIN credit ON credit.application_id = opened.application_id
    AND decision <> 'REVIEW_REQUIRED' AND decided_at >= opened_at
QUALIFY row_number() OVER (
    PARTITION BY opened.application_id ORDER BY decided_at, decision DESC
) = 1
