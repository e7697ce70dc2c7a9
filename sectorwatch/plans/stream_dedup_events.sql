-- Earliest delivery per event id; ties on DATEADDED broken by the remaining columns, NULLs first; a missing DATEADDED comes last.
WITH r AS (
    SELECT GLOBALEVENTID, DATEADDED, SQLDATE, Actor1Type1Code, Actor1Geo_ADM1Code, GoldsteinScale,
           row_number() OVER (PARTITION BY GLOBALEVENTID
                              ORDER BY DATEADDED ASC NULLS LAST, SQLDATE ASC NULLS FIRST,
                                       Actor1Type1Code ASC NULLS FIRST, Actor1Geo_ADM1Code ASC NULLS FIRST,
                                       GoldsteinScale ASC NULLS FIRST) AS rn
    FROM news_events
)
SELECT GLOBALEVENTID, DATEADDED, SQLDATE, Actor1Type1Code, Actor1Geo_ADM1Code, GoldsteinScale
FROM r WHERE rn = 1
