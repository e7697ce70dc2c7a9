-- Lines read, accepted and rejected per feed file of a known kind.
WITH lines AS (
    SELECT file_name, line_no, line,
           CASE WHEN lower(file_name) LIKE '%.export.csv' THEN 'export'
                WHEN lower(file_name) LIKE '%.mentions.csv' THEN 'mentions' END AS kind,
           string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END,
                        chr(9)) AS f
    FROM feed_lines
),
verdicts AS (
    SELECT *, CAST(len(f) AS INTEGER) AS field_count,
           CASE WHEN kind IS NULL THEN 'unknown_file'
                WHEN kind = 'export' AND len(f) <> 58 THEN 'field_count'
                WHEN kind = 'mentions' AND len(f) <> 16 THEN 'field_count'
                WHEN kind = 'export' AND NOT (f[31] = '' OR regexp_full_match(f[31], '[+-]?[0-9]+([.][0-9]+)?'))
                     THEN 'bad_number'
                WHEN kind = 'mentions' AND NOT (f[12] = '' OR regexp_full_match(f[12], '[+-]?[0-9]+'))
                     THEN 'bad_number'
                ELSE 'ok' END AS verdict
    FROM lines
)
SELECT file_name, kind, count(*) AS lines, count(*) FILTER (WHERE verdict = 'ok') AS accepted,
       count(*) FILTER (WHERE verdict <> 'ok') AS rejected
FROM verdicts WHERE kind IS NOT NULL GROUP BY 1, 2
