-- Events published in a later month than their event month.
SELECT substr(SQLDATE, 1, 6) AS event_month, substr(DATEADDED, 1, 6) AS arrival_month,
       count(*) AS rows, count(DISTINCT GLOBALEVENTID) AS events
FROM news_events WHERE substr(SQLDATE, 1, 6) < substr(DATEADDED, 1, 6)
GROUP BY 1, 2
