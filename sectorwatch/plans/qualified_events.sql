-- Qualified events: US events of the ten tracked sectors that name a state.
WITH qualified AS (
    SELECT GLOBALEVENTID, SQLDATE, MonthYear, Year, Actor1Code, Actor1Type1Code, Actor1Geo_CountryCode,
           Actor1Geo_ADM1Code, substring(Actor1Geo_ADM1Code, 3, 2) AS state, GoldsteinScale,
           CAST((GoldsteinScale + 10) * 100 / 20 AS DOUBLE) AS GoldsteinScale_norm
    FROM news_events
    WHERE Actor1Geo_CountryCode = 'US' AND Actor1Code <> 'null'
      AND Actor1Type1Code IN ('COP', 'GOV', 'AGR', 'BUS', 'DEV', 'EDU', 'ENV', 'HLH', 'MED', 'NGO')
      AND substring(Actor1Geo_ADM1Code, 3, 2) <> ''
)
SELECT GLOBALEVENTID, SQLDATE, MonthYear, Year, Actor1Code, Actor1Type1Code, Actor1Geo_CountryCode,
       Actor1Geo_ADM1Code, state, GoldsteinScale, GoldsteinScale_norm
FROM qualified
