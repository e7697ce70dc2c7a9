-- Change in mean impact per event from the previous calendar month.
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
means AS (
    SELECT state, Actor1Type1Code AS actor1type1code, CASE WHEN regexp_full_match(MonthYear, '[0-9]{6}') THEN CAST(try_strptime(MonthYear, '%Y%m') AS DATE) END AS monthyear,
           count(DISTINCT GLOBALEVENTID) AS event_counts, sum(GoldsteinScale_norm) AS impact_sum,
           sum(GoldsteinScale_norm) / count(DISTINCT GLOBALEVENTID) AS mean_impact
    FROM joined GROUP BY 1, 2, 3
)
SELECT m.state, m.actor1type1code, m.monthyear, m.mean_impact, p.mean_impact AS previous_mean_impact,
       m.mean_impact - p.mean_impact AS change
FROM means m LEFT JOIN means p
  ON p.state = m.state AND p.actor1type1code = m.actor1type1code
 AND p.monthyear = m.monthyear - INTERVAL 1 MONTH
