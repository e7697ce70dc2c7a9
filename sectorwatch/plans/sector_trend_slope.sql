-- Least-squares slope of monthly mean impact per event on the month index.
WITH qualified AS (
    SELECT GLOBALEVENTID, MonthYear, Actor1Type1Code, substring(Actor1Geo_ADM1Code, 3, 2) AS state,
           CAST((GoldsteinScale + 10) * 100 / 20 AS DOUBLE) AS GoldsteinScale_norm
    FROM news_events
    WHERE Actor1Geo_CountryCode = 'US' AND Actor1Code <> 'null'
      AND Actor1Type1Code IN ('COP', 'GOV', 'AGR', 'BUS', 'DEV', 'EDU', 'ENV', 'HLH', 'MED', 'NGO')
      AND substring(Actor1Geo_ADM1Code, 3, 2) <> ''
),
confidence AS (
    SELECT GLOBALEVENTID, avg(Confidence) AS avg_confidence FROM news_mentions GROUP BY GLOBALEVENTID
),
joined AS (
    SELECT q.*, c.avg_confidence FROM qualified q JOIN confidence c USING (GLOBALEVENTID)
),
pts AS (
    SELECT state, Actor1Type1Code AS actor1type1code,
           CASE WHEN regexp_full_match(MonthYear, '[0-9]{6}')
                THEN CAST(substr(MonthYear, 1, 4) AS INTEGER) * 12 + CAST(substr(MonthYear, 5, 2) AS INTEGER)
           END AS x,
           sum(GoldsteinScale_norm) / count(DISTINCT GLOBALEVENTID) AS y
    FROM joined GROUP BY 1, 2, 3
)
SELECT state, actor1type1code, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS months,
       CASE WHEN count(DISTINCT x) FILTER (WHERE y IS NOT NULL) >= 2 THEN regr_slope(y, x) END AS slope
FROM pts GROUP BY 1, 2
