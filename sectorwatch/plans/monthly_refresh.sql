-- The July 2019 summary as known at the end of that month: events published and mentions made by then.
SELECT substr(Actor1Geo_ADM1Code, 3, 2) AS state, 2019 AS year, DATE '2019-07-01' AS monthyear,
       Actor1Type1Code AS actor1type1code,
       CAST(count(DISTINCT GLOBALEVENTID) AS INTEGER) AS event_counts,
       sum((GoldsteinScale + 10) * 100 / 20) AS goldsteinscale_norm_sum, sum(confidence) AS confidence_sum
FROM news_events
JOIN (SELECT GLOBALEVENTID, avg(Confidence) AS confidence FROM news_mentions
      WHERE MentionTimeDate LIKE '201907%' GROUP BY ALL) USING (GLOBALEVENTID)
WHERE SQLDATE LIKE '201907%' AND left(DATEADDED, 6) <= '201907'
  AND Actor1Geo_CountryCode = 'US' AND Actor1Code <> 'null' AND substr(Actor1Geo_ADM1Code, 3, 2) <> ''
  AND Actor1Type1Code IN ('COP', 'GOV', 'AGR', 'BUS', 'DEV', 'EDU', 'ENV', 'HLH', 'MED', 'NGO')
GROUP BY 1, 4
