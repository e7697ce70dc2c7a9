-- Qualified event ids no mention refers to, from their earliest qualified row.
WITH qualified AS (
    SELECT GLOBALEVENTID, SQLDATE, Actor1Type1Code, substring(Actor1Geo_ADM1Code, 3, 2) AS state, DATEADDED
    FROM news_events
    WHERE Actor1Geo_CountryCode = 'US' AND Actor1Code <> 'null'
      AND Actor1Type1Code IN ('COP', 'GOV', 'AGR', 'BUS', 'DEV', 'EDU', 'ENV', 'HLH', 'MED', 'NGO')
      AND substring(Actor1Geo_ADM1Code, 3, 2) <> ''
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY GLOBALEVENTID
                                 ORDER BY DATEADDED, SQLDATE, state, Actor1Type1Code) AS rn
    FROM qualified
)
SELECT GLOBALEVENTID, state, Actor1Type1Code, SQLDATE FROM r
WHERE rn = 1 AND GLOBALEVENTID NOT IN (SELECT GLOBALEVENTID FROM news_mentions)
