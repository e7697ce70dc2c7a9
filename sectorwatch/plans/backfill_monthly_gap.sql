-- July 2019 per state and sector, as summarised from all history and as known at the end of the month.
WITH known AS (
    SELECT GLOBALEVENTID, avg(Confidence) AS ever, avg(Confidence) FILTER (MentionTimeDate LIKE '201907%') AS in_july,
           count(*) FILTER (MentionTimeDate LIKE '201907%') > 0 AS july_mentions
    FROM news_mentions GROUP BY ALL
),
july AS (
    SELECT substr(Actor1Geo_ADM1Code, 3, 2) AS state, Actor1Type1Code AS actor1type1code, GLOBALEVENTID AS id,
           (GoldsteinScale + 10) * 100 / 20 AS impact, ever, in_july,
           july_mentions AND coalesce(left(DATEADDED, 6) <= '201907', false) AS by_july
    FROM news_events JOIN known USING (GLOBALEVENTID)
    WHERE SQLDATE LIKE '201907%'
      AND Actor1Geo_CountryCode = 'US' AND Actor1Code <> 'null' AND substr(Actor1Geo_ADM1Code, 3, 2) <> ''
  AND Actor1Type1Code IN ('COP', 'GOV', 'AGR', 'BUS', 'DEV', 'EDU', 'ENV', 'HLH', 'MED', 'NGO')
)
SELECT state, actor1type1code, count(DISTINCT id) AS backfill_counts,
       nullif(count(DISTINCT id) FILTER (by_july), 0) AS monthly_counts,
       sum(impact) AS backfill_impact, sum(impact) FILTER (by_july) AS monthly_impact,
       sum(ever) AS backfill_confidence, sum(in_july) FILTER (by_july) AS monthly_confidence
FROM july GROUP BY ALL
