-- Served table with 2019-07 replaced by freshly computed monthly-refresh rows.
WITH qualified AS (
    SELECT GLOBALEVENTID, SQLDATE, Actor1Type1Code, substring(Actor1Geo_ADM1Code, 3, 2) AS state,
           CAST((GoldsteinScale + 10) * 100 / 20 AS DOUBLE) AS GoldsteinScale_norm, DATEADDED
    FROM news_events
    WHERE Actor1Geo_CountryCode = 'US' AND Actor1Code <> 'null'
      AND Actor1Type1Code IN ('COP', 'GOV', 'AGR', 'BUS', 'DEV', 'EDU', 'ENV', 'HLH', 'MED', 'NGO')
      AND substring(Actor1Geo_ADM1Code, 3, 2) <> ''
),
mconf AS (
    SELECT GLOBALEVENTID, avg(Confidence) AS avg_confidence
    FROM news_mentions WHERE starts_with(MentionTimeDate, '201907') GROUP BY GLOBALEVENTID
)
SELECT state, year, monthyear, actor1type1code, event_counts, goldsteinscale_norm_sum, confidence_sum
FROM served_trends WHERE monthyear IS DISTINCT FROM DATE '2019-07-01'
UNION ALL
SELECT state, 2019 AS year, DATE '2019-07-01' AS monthyear, Actor1Type1Code AS actor1type1code,
       CAST(count(DISTINCT GLOBALEVENTID) AS INTEGER) AS event_counts,
       sum(GoldsteinScale_norm) AS goldsteinscale_norm_sum, sum(avg_confidence) AS confidence_sum
FROM qualified JOIN mconf USING (GLOBALEVENTID)
WHERE starts_with(SQLDATE, '201907') AND substr(DATEADDED, 1, 6) <= '201907'
GROUP BY 1, 4
