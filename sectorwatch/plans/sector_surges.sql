-- Each month's mentioned events of a state's sector against the twelve calendar months before, empty ones included.
WITH counted AS (
    SELECT substring(Actor1Geo_ADM1Code, 3, 2) AS state, Actor1Type1Code AS actor1type1code,
           CASE WHEN regexp_full_match(MonthYear, '[0-9]{6}') THEN CAST(try_strptime(MonthYear, '%Y%m') AS DATE) END AS monthyear,
           count(DISTINCT GLOBALEVENTID) AS events
    FROM news_events
    WHERE Actor1Geo_CountryCode = 'US' AND Actor1Code <> 'null'
      AND Actor1Type1Code IN ('COP', 'GOV', 'AGR', 'BUS', 'DEV', 'EDU', 'ENV', 'HLH', 'MED', 'NGO')
      AND substring(Actor1Geo_ADM1Code, 3, 2) <> ''
      AND GLOBALEVENTID IN (SELECT GLOBALEVENTID FROM news_mentions)
    GROUP BY ALL
),
past AS (
    SELECT c.state, c.actor1type1code, c.monthyear, c.events, coalesce(p.events, 0) AS before
    FROM counted c CROSS JOIN range(1, 13) AS r(n)
    LEFT JOIN counted p ON p.state = c.state AND p.actor1type1code = c.actor1type1code AND p.monthyear = c.monthyear - to_months(CAST(r.n AS INTEGER))
    WHERE c.monthyear >= (SELECT min(try_strptime(substring(DATEADDED, 1, 6), '%Y%m')) FROM news_events
                          WHERE regexp_matches(DATEADDED, '^[0-9]{6}')) + INTERVAL 12 MONTH
)
SELECT state, actor1type1code, monthyear, events, avg(before) AS past_mean, stddev_pop(before) AS past_deviation,
       CASE WHEN min(before) < max(before) THEN (events - avg(before)) / stddev_pop(before) END AS score
FROM past GROUP BY state, actor1type1code, monthyear, events
