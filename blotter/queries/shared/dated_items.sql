items AS (
    SELECT * EXCLUDE (last_updated), make_timestamp(epoch_us(last_updated)) AS since
    FROM instrument_updates
    WHERE last_updated IS NOT NULL
    QUALIFY update_id = max(update_id) OVER (PARTITION BY instrument_code, last_updated)
    UNION ALL BY NAME
    SELECT * EXCLUDE (last_updated), TIMESTAMP '-infinity' AS since FROM instruments
)
