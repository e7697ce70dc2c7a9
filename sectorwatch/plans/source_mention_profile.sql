-- Per news source: mention rows, distinct events, mean confidence and share of all rows.
SELECT MentionSourceName, count(*) AS mentions, count(DISTINCT GLOBALEVENTID) AS events,
       avg(Confidence) AS mean_confidence,
       count(*) * 100.0 / (SELECT count(*) FROM news_mentions) AS share
FROM news_mentions GROUP BY MentionSourceName
