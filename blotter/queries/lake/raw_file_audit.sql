WITH lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(line_text, '[ \t]*') THEN 'blank'
            WHEN NOT json_valid(line_text) THEN 'malformed'
            WHEN json_type(line_text) = 'OBJECT' THEN 'trade' ELSE 'malformed' END AS kind,
        row_number() OVER (PARTITION BY line_text ORDER BY landed_at, file_name, line_no) AS copy_no
    FROM trade_lines
)
SELECT file_name, count(*) AS line_count, count(*) FILTER (kind = 'blank') AS blank_count,
    count(*) FILTER (kind = 'trade') AS trade_count,
    count(*) FILTER (kind = 'malformed') AS malformed_count,
    min(line_no) FILTER (kind = 'malformed') AS first_malformed_line,
    count(*) FILTER (kind = 'trade' AND copy_no > 1) AS repeated_count
FROM lines
GROUP BY file_name
