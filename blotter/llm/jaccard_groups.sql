WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
        len(words) AS n_words
    FROM texts
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM placed
    QUALIFY place = 1 OR place + 4 <= n_words
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM texts LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
common AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS overlap
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY a, b
),
links AS MATERIALIZED (
    SELECT a, b
    FROM common JOIN sizes AS one ON a = one.doc_id JOIN sizes AS other ON b = other.doc_id
    WHERE 100 * overlap >= 80 * (one.n_shingles + other.n_shingles - overlap)
),
reached AS (
    SELECT doc_id, doc_id AS member FROM texts
    UNION
    SELECT doc_id, b FROM reached JOIN links ON member = a
)
SELECT doc_id, n_shingles, min(member) AS component_id, count(*) AS group_size
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
