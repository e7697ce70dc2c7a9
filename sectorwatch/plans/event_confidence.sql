-- Mean mention confidence per event id over all mentions.
SELECT GLOBALEVENTID, avg(Confidence) AS avg_confidence FROM news_mentions GROUP BY GLOBALEVENTID
