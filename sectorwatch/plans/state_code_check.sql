-- Qualified rows per derived state code that is not one of the 51 postal codes.
WITH qualified AS (
    SELECT GLOBALEVENTID, substring(Actor1Geo_ADM1Code, 3, 2) AS state
    FROM news_events
    WHERE Actor1Geo_CountryCode = 'US' AND Actor1Code <> 'null'
      AND Actor1Type1Code IN ('COP', 'GOV', 'AGR', 'BUS', 'DEV', 'EDU', 'ENV', 'HLH', 'MED', 'NGO')
      AND substring(Actor1Geo_ADM1Code, 3, 2) <> ''
)
SELECT state, count(*) AS rows, count(DISTINCT GLOBALEVENTID) AS events
FROM qualified
WHERE state NOT IN ('AL','AK','AZ','AR','CA','CO','CT','DE','DC','FL','GA','HI','ID','IL','IN','IA','KS',
                    'KY','LA','ME','MD','MA','MI','MN','MS','MO','MT','NE','NV','NH','NJ','NM','NY','NC',
                    'ND','OH','OK','OR','PA','RI','SC','SD','TN','TX','UT','VT','VA','WA','WV','WI','WY')
GROUP BY state
