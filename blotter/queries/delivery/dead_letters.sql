WITH $attempts
SELECT event_id,
    CASE WHEN bool_or(succeeded) THEN 'DELIVERED' WHEN count(*) >= 3 THEN 'DEAD' ELSE 'RETRY' END
        AS status,
    count(*) AS attempts, count(*) FILTER (NOT succeeded) AS failures,
    min(attempted_at) AS first_attempt_at, max(attempted_at) AS last_attempt_at,
    first(error_code ORDER BY attempted_at DESC, error_code DESC) FILTER (NOT succeeded)
        AS last_error
FROM attempts
GROUP BY event_id
