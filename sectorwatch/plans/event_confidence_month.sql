-- Mean mention confidence per event id over the mentions made in 2019-07.
SELECT GLOBALEVENTID, avg(Confidence) AS avg_confidence
FROM news_mentions WHERE starts_with(MentionTimeDate, '201907') GROUP BY GLOBALEVENTID
