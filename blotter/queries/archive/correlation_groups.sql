WITH RECURSIVE $bus,
texts AS (SELECT event_id, detail AS text FROM bus),
$json_trades,
mentions AS (
    SELECT event_id, unnest([
        'event ' || event_id,
        'trade ' || nullif(strings['trade_id'], ''),
        'application ' || nullif(strings['application_id'], ''),
        'call ' || regexp_replace(
            nullif(strings['correlation_id'], ''), '(?s)^(.{36})-[0-9]+\z', '\1')
    ]) AS id
    FROM documents
),
links AS (
    SELECT DISTINCT a.id AS id, b.id AS neighbour
    FROM mentions AS a JOIN mentions AS b USING (event_id)
    WHERE a.id <> b.id
),
reached(id, label) USING KEY (id) AS (
    SELECT id, min(event_id) FROM mentions WHERE id IS NOT NULL GROUP BY id
    UNION ALL
    SELECT neighbour, min(reached.label)
    FROM reached JOIN links USING (id) JOIN recurring.reached AS known ON known.id = neighbour
    WHERE reached.label < known.label
    GROUP BY neighbour
)
SELECT event_id, label AS group_id, count(*) OVER flow AS group_size,
    min(published_at) OVER flow AS started_at
FROM bus JOIN reached ON id = 'event ' || event_id
WINDOW flow AS (PARTITION BY label)
