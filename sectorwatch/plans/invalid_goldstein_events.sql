-- Event rows whose score is missing or off the -10..10 scale.
SELECT GLOBALEVENTID, DATEADDED, GoldsteinScale,
       CASE WHEN GoldsteinScale IS NULL THEN 'missing' ELSE 'out_of_range' END AS reason
FROM news_events
WHERE GoldsteinScale IS NULL OR isnan(GoldsteinScale) OR GoldsteinScale < -10 OR GoldsteinScale > 10
