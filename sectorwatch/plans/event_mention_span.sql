-- Per event: mention rows, distinct sources and the span of full mention stamps.
SELECT GLOBALEVENTID, count(*) AS mentions, count(DISTINCT MentionSourceName) AS sources,
       min(CASE WHEN length(MentionTimeDate) = 14 THEN MentionTimeDate END) AS first_mention,
       max(CASE WHEN length(MentionTimeDate) = 14 THEN MentionTimeDate END) AS last_mention,
       count(DISTINCT CASE WHEN length(MentionTimeDate) = 14 THEN substr(MentionTimeDate, 1, 6) END) AS months
FROM news_mentions GROUP BY GLOBALEVENTID
