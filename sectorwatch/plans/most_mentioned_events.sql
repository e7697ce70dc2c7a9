-- The twenty most mentioned events with sector and region of their latest event row.
WITH counts AS (SELECT GLOBALEVENTID, count(*) AS mentions FROM news_mentions GROUP BY 1),
top AS (
    SELECT *, CAST(row_number() OVER (ORDER BY mentions DESC, GLOBALEVENTID ASC) AS INTEGER) AS rank
    FROM counts ORDER BY mentions DESC, GLOBALEVENTID ASC LIMIT 20
),
latest AS (
    SELECT GLOBALEVENTID, Actor1Type1Code, Actor1Geo_ADM1Code,
           row_number() OVER (PARTITION BY GLOBALEVENTID ORDER BY DATEADDED DESC,
                              Actor1Type1Code ASC NULLS LAST, Actor1Geo_ADM1Code ASC NULLS LAST) AS rn
    FROM news_events
)
SELECT t.rank, t.GLOBALEVENTID, t.mentions, l.Actor1Type1Code, l.Actor1Geo_ADM1Code
FROM top t LEFT JOIN latest l ON l.GLOBALEVENTID = t.GLOBALEVENTID AND l.rn = 1
