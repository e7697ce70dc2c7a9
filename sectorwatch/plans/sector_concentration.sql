-- A sector's share of its state's mentioned events against its share of the country's, by year.
WITH counted AS (
    SELECT TRY_CAST(Year AS INTEGER) AS year, substring(Actor1Geo_ADM1Code, 3, 2) AS state, Actor1Type1Code AS actor1type1code,
           count(DISTINCT GLOBALEVENTID) AS events
    FROM news_events
    WHERE Actor1Geo_CountryCode = 'US' AND Actor1Code <> 'null'
      AND Actor1Type1Code IN ('COP', 'GOV', 'AGR', 'BUS', 'DEV', 'EDU', 'ENV', 'HLH', 'MED', 'NGO')
      AND substring(Actor1Geo_ADM1Code, 3, 2) <> ''
      AND GLOBALEVENTID IN (SELECT GLOBALEVENTID FROM news_mentions)
    GROUP BY ALL
),
shares AS (
    SELECT c.*, events / (SELECT sum(events) FROM counted s WHERE s.year IS NOT DISTINCT FROM c.year AND s.state = c.state) AS state_share,
           (SELECT sum(events) FROM counted s WHERE s.year IS NOT DISTINCT FROM c.year AND s.actor1type1code = c.actor1type1code)
           / (SELECT sum(events) FROM counted s WHERE s.year IS NOT DISTINCT FROM c.year) AS national_share
    FROM counted c
)
SELECT *, state_share / national_share AS concentration FROM shares
