texts AS (
    SELECT batch_id, (position - 1)::INTEGER AS record_no, entry.message_id, entry.body AS text
    FROM (
        SELECT batch_id, unnest(records) AS entry, generate_subscripts(records, 1) AS position
        FROM queue_batches
    )
)
