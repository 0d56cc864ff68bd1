WITH profiles AS (
    SELECT {
        'filled': count(COLUMNS(* EXCLUDE landed_at)),
        'different': count(DISTINCT COLUMNS(* EXCLUDE landed_at)),
        'lowest': min(COLUMNS(* EXCLUDE landed_at))::VARCHAR,
        'highest': max(COLUMNS(* EXCLUDE landed_at))::VARCHAR,
        'size': count(*),
        'repeats': count(trade_id) - count(DISTINCT trade_id)
    } AS "\0"
    FROM raw_trades
)
SELECT column_name, profile.size AS row_count, profile.size - profile.filled AS null_count,
    profile.different AS distinct_count, profile.lowest AS min_value, profile.highest AS max_value,
    profile.repeats AS duplicate_keys
FROM (UNPIVOT profiles ON COLUMNS(*) INTO NAME column_name VALUE profile)
