-- The three most mentioned events of each state, month and sector, as last delivered.
WITH qualified AS (
    SELECT substring(Actor1Geo_ADM1Code, 3, 2) AS state, Actor1Type1Code AS actor1type1code, GLOBALEVENTID, DATEADDED, SOURCEURL, GoldsteinScale,
           CASE WHEN regexp_full_match(MonthYear, '[0-9]{6}') THEN CAST(try_strptime(MonthYear, '%Y%m') AS DATE) END AS monthyear
    FROM news_events
    WHERE Actor1Geo_CountryCode = 'US' AND Actor1Code <> 'null'
      AND Actor1Type1Code IN ('COP', 'GOV', 'AGR', 'BUS', 'DEV', 'EDU', 'ENV', 'HLH', 'MED', 'NGO')
      AND substring(Actor1Geo_ADM1Code, 3, 2) <> ''
),
latest AS (
    SELECT * FROM qualified
    QUALIFY row_number() OVER (PARTITION BY state, monthyear, actor1type1code, GLOBALEVENTID
                               ORDER BY DATEADDED DESC, SOURCEURL NULLS LAST, GoldsteinScale NULLS LAST) = 1
),
ranked AS (
    SELECT l.*, m.mentions, CAST(row_number() OVER (PARTITION BY state, monthyear, actor1type1code
                                                    ORDER BY m.mentions DESC, l.GLOBALEVENTID) AS INTEGER) AS rank
    FROM latest l JOIN (SELECT GLOBALEVENTID, count(*) AS mentions FROM news_mentions GROUP BY 1) m USING (GLOBALEVENTID)
)
SELECT state, monthyear, actor1type1code, rank, GLOBALEVENTID, mentions, (GoldsteinScale + 10) * 100 / 20 AS impact, SOURCEURL
FROM ranked WHERE rank <= 3
