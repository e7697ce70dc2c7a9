-- Top three sectors by mentioned qualified events per state and month.
WITH qualified AS (
    SELECT GLOBALEVENTID, MonthYear, Actor1Type1Code, substring(Actor1Geo_ADM1Code, 3, 2) AS state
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
counts AS (
    SELECT state, CASE WHEN regexp_full_match(MonthYear, '[0-9]{6}') THEN CAST(try_strptime(MonthYear, '%Y%m') AS DATE) END AS monthyear, Actor1Type1Code AS actor1type1code,
           count(DISTINCT GLOBALEVENTID) AS event_counts
    FROM joined GROUP BY 1, 2, 3
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY state, monthyear
                                      ORDER BY event_counts DESC, actor1type1code ASC) AS INTEGER) AS rank
    FROM counts
)
SELECT state, monthyear, rank, actor1type1code, event_counts FROM ranked WHERE rank <= 3
