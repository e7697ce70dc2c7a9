-- Three-calendar-month rolling mean impact per event per state and sector.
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
SELECT m.state, m.actor1type1code, m.monthyear,
       CAST(sum(w.event_counts) AS BIGINT) AS window_events, sum(w.impact_sum) AS window_impact,
       sum(w.impact_sum) / sum(w.event_counts) AS rolling_mean
FROM means m JOIN means w
  ON w.state = m.state AND w.actor1type1code = m.actor1type1code
 AND w.monthyear BETWEEN m.monthyear - INTERVAL 2 MONTH AND m.monthyear
GROUP BY 1, 2, 3
UNION ALL
SELECT state, actor1type1code, monthyear, CAST(event_counts AS BIGINT), impact_sum,
       impact_sum / event_counts
FROM means WHERE monthyear IS NULL
