-- Per state, month and sector: mentioned events, their impact and the mean confidence of their mentions.
SELECT substr(Actor1Geo_ADM1Code, 3, 2) AS state, TRY_CAST(Year AS INTEGER) AS year,
       CASE WHEN regexp_full_match(MonthYear, '[0-9]{6}') THEN CAST(try_strptime(MonthYear, '%Y%m') AS DATE) END AS monthyear,
       Actor1Type1Code AS actor1type1code,
       CAST(count(DISTINCT GLOBALEVENTID) AS INTEGER) AS event_counts,
       sum((GoldsteinScale + 10) * 100 / 20) AS goldsteinscale_norm_sum, sum(confidence) AS confidence_sum
FROM news_events
JOIN (SELECT GLOBALEVENTID, avg(Confidence) AS confidence FROM news_mentions GROUP BY ALL) USING (GLOBALEVENTID)
WHERE Actor1Geo_CountryCode = 'US' AND Actor1Code <> 'null' AND substr(Actor1Geo_ADM1Code, 3, 2) <> ''
  AND Actor1Type1Code IN ('COP', 'GOV', 'AGR', 'BUS', 'DEV', 'EDU', 'ENV', 'HLH', 'MED', 'NGO')
GROUP BY 1, 2, 3, 4
