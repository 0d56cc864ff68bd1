WITH $lake,
days AS (
    SELECT instrument, trade_date, sum(quantity) AS total_volume
    FROM lake WHERE quantity > 0
    GROUP BY ALL
)
SELECT d.*, count(*)::INTEGER AS baseline_days,
    sum(b.total_volume)::DOUBLE / count(*) AS baseline_mean,
    stddev_samp(b.total_volume) AS baseline_stddev,
    (d.total_volume - baseline_mean) / baseline_stddev AS z_score
FROM days AS d
JOIN days AS b ON b.instrument = d.instrument AND d.trade_date - b.trade_date BETWEEN 1 AND 28
GROUP BY d.instrument, d.trade_date, d.total_volume
HAVING baseline_days >= 10 AND min(b.total_volume) < max(b.total_volume) AND z_score > 3
