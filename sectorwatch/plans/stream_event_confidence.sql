-- Running mention count and mean confidence per event, once all mentions arrived.
SELECT GLOBALEVENTID, count(*) AS mentions, avg(Confidence) AS avg_confidence
FROM news_mentions GROUP BY GLOBALEVENTID
