WITH $bus,
texts AS (SELECT *, detail AS text FROM bus WHERE detail_type = 'CustomerUpdated'),
$json_trades,
updates AS (
    SELECT *, row_number() OVER (ORDER BY published_at, event_id) AS turn,
        if(json_type(doc, '/address/street') = 'VARCHAR', doc ->> '/address/street', NULL)
            AS street,
        if(json_type(doc, '/address/town') = 'VARCHAR', doc ->> '/address/town', NULL) AS town,
        if(types['consent'] = 'boolean', (doc ->> '/consent') = 'true', NULL) AS consent
    FROM documents
    WHERE strings['customer_id'] <> ''
)
SELECT strings['customer_id'] AS customer_id,
    arg_max_null(strings['channel'], turn) FILTER ('channel' IN keys) AS channel,
    arg_max_null(strings['phone'], turn) FILTER ('phone' IN keys) AS phone,
    arg_max_null(street, turn) FILTER ('address' IN keys) AS street,
    arg_max_null(town, turn) FILTER ('address' IN keys) AS town,
    arg_max_null(strings['address'], turn) FILTER ('address' IN keys) AS address_text,
    arg_max_null(consent, turn) FILTER ('consent' IN keys) AS consent,
    count(*) AS update_count, max(published_at) AS updated_at
FROM updates
GROUP BY customer_id
