-- Monthly-refresh semantics applied to every event month.
WITH qualified AS (
    SELECT GLOBALEVENTID, SQLDATE, Actor1Type1Code, substring(Actor1Geo_ADM1Code, 3, 2) AS state,
           CAST((GoldsteinScale + 10) * 100 / 20 AS DOUBLE) AS GoldsteinScale_norm, DATEADDED
    FROM news_events
    WHERE Actor1Geo_CountryCode = 'US' AND Actor1Code <> 'null'
      AND Actor1Type1Code IN ('COP', 'GOV', 'AGR', 'BUS', 'DEV', 'EDU', 'ENV', 'HLH', 'MED', 'NGO')
      AND substring(Actor1Geo_ADM1Code, 3, 2) <> ''
),
e AS (SELECT *, substr(SQLDATE, 1, 6) AS m FROM qualified WHERE substr(DATEADDED, 1, 6) <= substr(SQLDATE, 1, 6)),
c AS (
    SELECT GLOBALEVENTID, substr(MentionTimeDate, 1, 6) AS m, avg(Confidence) AS avg_confidence
    FROM news_mentions WHERE MentionTimeDate IS NOT NULL GROUP BY 1, 2
)
SELECT state, TRY_CAST(substr(e.m, 1, 4) AS INTEGER) AS year, CASE WHEN regexp_full_match(e.m, '[0-9]{6}') THEN CAST(try_strptime(e.m, '%Y%m') AS DATE) END AS monthyear,
       Actor1Type1Code AS actor1type1code, CAST(count(DISTINCT GLOBALEVENTID) AS INTEGER) AS event_counts,
       sum(GoldsteinScale_norm) AS goldsteinscale_norm_sum, sum(avg_confidence) AS confidence_sum
FROM e JOIN c USING (GLOBALEVENTID, m)
GROUP BY 1, 2, 3, 4
