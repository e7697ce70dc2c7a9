-- Valid mention lines parsed under the 16-field layout.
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
SELECT file_name, line_no,
       nullif(f[1], '') AS GLOBALEVENTID,
       nullif(f[2], '') AS EventTimeDate,
       nullif(f[3], '') AS MentionTimeDate,
       nullif(f[4], '') AS MentionType,
       nullif(f[5], '') AS MentionSourceName,
       nullif(f[6], '') AS MentionIdentifier,
       nullif(f[7], '') AS SentenceID,
       nullif(f[8], '') AS Actor1CharOffset,
       nullif(f[9], '') AS Actor2CharOffset,
       nullif(f[10], '') AS ActionCharOffset,
       nullif(f[11], '') AS InRawText,
       TRY_CAST(nullif(f[12], '') AS INTEGER) AS Confidence,
       nullif(f[13], '') AS MentionDocLen,
       nullif(f[14], '') AS MentionDocTone,
       nullif(f[15], '') AS MentionDocTranslationInfo,
       nullif(f[16], '') AS Extras
FROM verdicts WHERE kind = 'mentions' AND verdict = 'ok'
