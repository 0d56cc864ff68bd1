WITH merged AS (
    SELECT * EXCLUDE (update_id),
        if(instrument_code IN (SELECT instrument_code FROM instruments), 'REPLACED', 'INSERTED')
            AS action
    FROM instrument_updates
    QUALIFY row_number() OVER (
        PARTITION BY instrument_code ORDER BY last_updated DESC NULLS LAST, update_id DESC
    ) = 1
    UNION ALL
    SELECT *, 'KEPT' FROM instruments ANTI JOIN instrument_updates USING (instrument_code)
)
SELECT * REPLACE (make_timestamp(epoch_us(last_updated)) AS last_updated) FROM merged
