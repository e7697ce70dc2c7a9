-- Event and mention files to fetch from 2019-07 on, with archive and member names.
WITH p AS (
    SELECT DISTINCT line, regexp_extract(line, '([0-9]+)[^0-9]*$', 1) AS stamp
    FROM feed_manifest WHERE regexp_matches(line, '[0-9]')
),
k AS (
    SELECT CASE WHEN contains(line, 'export') THEN 'export'
                WHEN contains(line, 'mentions') THEN 'mentions' END AS kind,
           stamp, TRY_CAST(substr(stamp, 1, 6) AS INTEGER) AS month
    FROM p
)
SELECT DISTINCT kind, stamp, month, stamp || '.' || kind || '.CSV.zip' AS archive_name,
       stamp || '.' || kind || '.CSV' AS member_name
FROM k WHERE kind IS NOT NULL AND month >= 201907
