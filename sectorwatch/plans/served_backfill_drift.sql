-- Served table totals beside a fresh backfill per state, month and sector.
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
),
fresh AS (
SELECT state, TRY_CAST(Year AS INTEGER) AS year, CASE WHEN regexp_full_match(MonthYear, '[0-9]{6}') THEN CAST(try_strptime(MonthYear, '%Y%m') AS DATE) END AS monthyear,
       Actor1Type1Code AS actor1type1code,
       CAST(count(DISTINCT GLOBALEVENTID) AS INTEGER) AS event_counts,
       sum(GoldsteinScale_norm) AS goldsteinscale_norm_sum, sum(avg_confidence) AS confidence_sum
FROM joined
GROUP BY 1, 2, 3, 4

),
s AS (
    SELECT rtrim(state) AS state, monthyear, actor1type1code, CAST(sum(event_counts) AS BIGINT) AS served_counts,
           sum(goldsteinscale_norm_sum) AS served_impact, sum(confidence_sum) AS served_confidence
    FROM served_trends GROUP BY 1, 2, 3
),
f AS (
    SELECT rtrim(state) AS state, monthyear, actor1type1code, CAST(sum(event_counts) AS BIGINT) AS fresh_counts,
           sum(goldsteinscale_norm_sum) AS fresh_impact, sum(confidence_sum) AS fresh_confidence
    FROM fresh GROUP BY 1, 2, 3
)
SELECT coalesce(s.state, f.state) AS state, coalesce(s.monthyear, f.monthyear) AS monthyear,
       coalesce(s.actor1type1code, f.actor1type1code) AS actor1type1code,
       served_counts, fresh_counts, served_impact, fresh_impact, served_confidence, fresh_confidence,
       fresh_impact - served_impact AS impact_change
FROM s FULL OUTER JOIN f
  ON s.state IS NOT DISTINCT FROM f.state AND s.monthyear IS NOT DISTINCT FROM f.monthyear
 AND s.actor1type1code IS NOT DISTINCT FROM f.actor1type1code
