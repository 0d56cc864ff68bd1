WITH $lake,
days AS (SELECT landed_at::DATE AS landing_date, count(*) AS row_count FROM lake GROUP BY ALL)
SELECT *, (DATE '2024-04-01' - landing_date)::INTEGER AS age_days,
    CASE WHEN age_days <= 30 THEN 'STANDARD' WHEN age_days <= 90 THEN 'INFREQUENT'
        WHEN landing_date >= '2017-04-01' THEN 'COLD' ELSE 'DELETE' END AS storage_class,
    CASE storage_class WHEN 'STANDARD' THEN landing_date + 31
        WHEN 'INFREQUENT' THEN landing_date + 91
        WHEN 'COLD' THEN (landing_date + INTERVAL 7 YEAR)::DATE + 1 END AS next_move
FROM days
