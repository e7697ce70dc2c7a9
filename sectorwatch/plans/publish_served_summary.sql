-- Served table after appending the backfill summary.
WITH s AS (
WITH qualified AS (
    SELECT GLOBALEVENTID, MonthYear, Year, Actor1Type1Code, substring(Actor1Geo_ADM1Code, 3, 2) AS state,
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
)
SELECT state, TRY_CAST(Year AS INTEGER) AS year, CASE WHEN regexp_full_match(MonthYear, '[0-9]{6}') THEN CAST(try_strptime(MonthYear, '%Y%m') AS DATE) END AS monthyear,
       Actor1Type1Code AS actor1type1code,
       CAST(count(DISTINCT GLOBALEVENTID) AS INTEGER) AS event_counts,
       sum(GoldsteinScale_norm) AS goldsteinscale_norm_sum, sum(avg_confidence) AS confidence_sum
FROM joined
GROUP BY 1, 2, 3, 4
)
SELECT state, year, monthyear, actor1type1code, event_counts, goldsteinscale_norm_sum, confidence_sum
FROM served_trends
UNION ALL
SELECT state, year, monthyear, actor1type1code, event_counts, goldsteinscale_norm_sum, confidence_sum FROM s
