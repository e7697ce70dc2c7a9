-- The compacted mention lake read back: every row under Year, Month, Day.
SELECT GLOBALEVENTID, EventTimeDate, MentionTimeDate, MentionType, MentionSourceName, MentionIdentifier, SentenceID, Actor1CharOffset, Actor2CharOffset, ActionCharOffset, InRawText, Confidence, MentionDocLen, MentionDocTone, MentionDocTranslationInfo, Extras,
       TRY_CAST(nullif(substr(MentionTimeDate, 1, 4), '') AS INTEGER) AS Year,
       TRY_CAST(nullif(substr(MentionTimeDate, 5, 2), '') AS INTEGER) AS Month,
       TRY_CAST(nullif(substr(MentionTimeDate, 7, 2), '') AS INTEGER) AS Day
FROM news_mentions
