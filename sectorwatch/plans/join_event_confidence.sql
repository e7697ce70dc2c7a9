-- Qualified events with their mean mention confidence; unmentioned events drop.
WITH qualified AS (
    SELECT GLOBALEVENTID, SQLDATE, MonthYear, Year, Actor1Code, Actor1Type1Code, Actor1Geo_CountryCode,
           Actor1Geo_ADM1Code, substring(Actor1Geo_ADM1Code, 3, 2) AS state, GoldsteinScale,
           CAST((GoldsteinScale + 10) * 100 / 20 AS DOUBLE) AS GoldsteinScale_norm
    FROM news_events
    WHERE Actor1Geo_CountryCode = 'US' AND Actor1Code <> 'null'
      AND Actor1Type1Code IN ('COP', 'GOV', 'AGR', 'BUS', 'DEV', 'EDU', 'ENV', 'HLH', 'MED', 'NGO')
      AND substring(Actor1Geo_ADM1Code, 3, 2) <> ''
),
confidence AS (
    SELECT GLOBALEVENTID, avg(Confidence) AS avg_confidence FROM news_mentions GROUP BY GLOBALEVENTID
)
SELECT q.GLOBALEVENTID, SQLDATE, MonthYear, Year, Actor1Code, Actor1Type1Code, Actor1Geo_CountryCode,
       Actor1Geo_ADM1Code, state, GoldsteinScale, GoldsteinScale_norm, c.avg_confidence AS Avg_Confidence
FROM qualified q JOIN confidence c USING (GLOBALEVENTID)
