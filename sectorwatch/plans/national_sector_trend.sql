-- Country-wide totals and per-event means per month and sector.
WITH qualified AS (
    SELECT GLOBALEVENTID, MonthYear, Actor1Type1Code, CAST((GoldsteinScale + 10) * 100 / 20 AS DOUBLE) AS GoldsteinScale_norm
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
g AS (
    SELECT CASE WHEN regexp_full_match(MonthYear, '[0-9]{6}') THEN CAST(try_strptime(MonthYear, '%Y%m') AS DATE) END AS monthyear, Actor1Type1Code AS actor1type1code,
           count(DISTINCT GLOBALEVENTID) AS event_counts, sum(GoldsteinScale_norm) AS impact_sum,
           sum(avg_confidence) AS confidence_sum
    FROM joined GROUP BY 1, 2
)
SELECT *, impact_sum / event_counts AS mean_impact, confidence_sum / event_counts AS mean_confidence FROM g
