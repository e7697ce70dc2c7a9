-- The mention lake read back: every row with its five time partition values as ints.
SELECT GLOBALEVENTID, EventTimeDate, MentionTimeDate, MentionType, MentionSourceName, MentionIdentifier, SentenceID, Actor1CharOffset, Actor2CharOffset, ActionCharOffset, InRawText, Confidence, MentionDocLen, MentionDocTone, MentionDocTranslationInfo, Extras,
       TRY_CAST(nullif(substr(MentionTimeDate, 1, 4), '') AS INTEGER) AS Year,
       TRY_CAST(nullif(substr(MentionTimeDate, 5, 2), '') AS INTEGER) AS Month,
       TRY_CAST(nullif(substr(MentionTimeDate, 7, 2), '') AS INTEGER) AS Day,
       TRY_CAST(nullif(substr(MentionTimeDate, 9, 2), '') AS INTEGER) AS Hour,
       TRY_CAST(nullif(substr(MentionTimeDate, 11, 2), '') AS INTEGER) AS Minute
FROM news_mentions
