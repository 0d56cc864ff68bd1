WITH $bus
SELECT event_id, source, detail_type, detail, published_at FROM bus
