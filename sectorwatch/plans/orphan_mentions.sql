-- Mentioned event ids without an event row.
SELECT GLOBALEVENTID, count(*) AS mentions, min(MentionTimeDate) AS first_mention,
       max(MentionTimeDate) AS last_mention
FROM news_mentions
WHERE GLOBALEVENTID NOT IN (SELECT GLOBALEVENTID FROM news_events)
GROUP BY GLOBALEVENTID
