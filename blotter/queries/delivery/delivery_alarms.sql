WITH $attempts,
counted AS (
    SELECT *, count(*) FILTER (error_code = 'THROTTLED')
        OVER (PARTITION BY date_trunc('minute', attempted_at)) AS throttles
    FROM attempts
),
hours AS (
    SELECT date_trunc('hour', attempted_at) AS hour_start, count(*) AS attempts,
        count(*) FILTER (NOT succeeded) AS failures, max(throttles) AS peak_throttles,
        list(latency_ms ORDER BY latency_ms) FILTER (isfinite(latency_ms)) AS latencies
    FROM counted
    GROUP BY ALL
),
died AS (SELECT date_trunc('hour', dead_at) AS hour_start, count(*) AS n FROM deaths GROUP BY ALL)
SELECT hour_start, attempts, failures, coalesce(n, 0) AS dead_letters,
    latencies[(len(latencies) * 99 + 99) // 100] AS p99_latency_ms, peak_throttles,
    dead_letters > 0 AS dead_letter_alarm, failures * 100 > attempts AS error_alarm,
    (p99_latency_ms > 100) IS TRUE AS latency_alarm, peak_throttles > 10 AS throttle_alarm
FROM hours LEFT JOIN died USING (hour_start)
