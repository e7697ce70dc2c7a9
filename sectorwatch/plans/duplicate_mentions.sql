-- Exactly repeated mention rows per mention month.
WITH v AS (SELECT GLOBALEVENTID, EventTimeDate, MentionTimeDate, MentionType, MentionSourceName, MentionIdentifier, SentenceID, Actor1CharOffset, Actor2CharOffset, ActionCharOffset, InRawText, Confidence, MentionDocLen, MentionDocTone, MentionDocTranslationInfo, Extras, count(*) AS n FROM news_mentions GROUP BY ALL)
SELECT substr(MentionTimeDate, 1, 6) AS month, sum(n) AS rows, count(*) AS distinct_rows,
       sum(n) - count(*) AS extra_copies
FROM v GROUP BY 1
