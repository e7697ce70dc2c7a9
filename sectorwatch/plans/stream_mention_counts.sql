-- Mentions and distinct events per news source in 15-minute windows of mention time.
WITH t AS (
    SELECT CAST(strptime(substr(MentionTimeDate, 1, 12), '%Y%m%d%H%M') AS TIMESTAMP) AS ts,
           MentionSourceName, GLOBALEVENTID
    FROM news_mentions WHERE regexp_full_match(MentionTimeDate, '[0-9]{14}')
)
SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS window_start, MentionSourceName,
       count(*) AS mentions, count(DISTINCT GLOBALEVENTID) AS events
FROM t GROUP BY 1, 2
