-- Backfill summary computed straight from raw feed lines.
WITH lines AS (
    SELECT file_name, line_no, line,
           CASE WHEN lower(file_name) LIKE '%.export.csv' THEN 'export'
                WHEN lower(file_name) LIKE '%.mentions.csv' THEN 'mentions' END AS kind,
           string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END,
                        chr(9)) AS f
    FROM feed_lines
),
verdicts AS (
    SELECT *, CAST(len(f) AS INTEGER) AS field_count,
           CASE WHEN kind IS NULL THEN 'unknown_file'
                WHEN kind = 'export' AND len(f) <> 58 THEN 'field_count'
                WHEN kind = 'mentions' AND len(f) <> 16 THEN 'field_count'
                WHEN kind = 'export' AND NOT (f[31] = '' OR regexp_full_match(f[31], '[+-]?[0-9]+([.][0-9]+)?'))
                     THEN 'bad_number'
                WHEN kind = 'mentions' AND NOT (f[12] = '' OR regexp_full_match(f[12], '[+-]?[0-9]+'))
                     THEN 'bad_number'
                ELSE 'ok' END AS verdict
    FROM lines
),
ev AS (
    SELECT nullif(f[1], '') AS GLOBALEVENTID,
       nullif(f[2], '') AS SQLDATE,
       nullif(f[3], '') AS MonthYear,
       nullif(f[4], '') AS Year,
       nullif(f[5], '') AS FractionDate,
       nullif(f[6], '') AS Actor1Code,
       nullif(f[7], '') AS Actor1Name,
       nullif(f[8], '') AS Actor1CountryCode,
       nullif(f[9], '') AS Actor1KnownGroupCode,
       nullif(f[10], '') AS Actor1EthnicCode,
       nullif(f[11], '') AS Actor1Religion1Code,
       nullif(f[12], '') AS Actor1Religion2Code,
       nullif(f[13], '') AS Actor1Type1Code,
       nullif(f[14], '') AS Actor1Type2Code,
       nullif(f[15], '') AS Actor1Type3Code,
       nullif(f[16], '') AS Actor2Code,
       nullif(f[17], '') AS Actor2Name,
       nullif(f[18], '') AS Actor2CountryCode,
       nullif(f[19], '') AS Actor2KnownGroupCode,
       nullif(f[20], '') AS Actor2EthnicCode,
       nullif(f[21], '') AS Actor2Religion1Code,
       nullif(f[22], '') AS Actor2Religion2Code,
       nullif(f[23], '') AS Actor2Type1Code,
       nullif(f[24], '') AS Actor2Type2Code,
       nullif(f[25], '') AS Actor2Type3Code,
       nullif(f[26], '') AS IsRootEvent,
       nullif(f[27], '') AS EventCode,
       nullif(f[28], '') AS EventBaseCode,
       nullif(f[29], '') AS EventRootCode,
       nullif(f[30], '') AS QuadClass,
       TRY_CAST(nullif(f[31], '') AS DOUBLE) AS GoldsteinScale,
       nullif(f[32], '') AS NumMentions,
       nullif(f[33], '') AS NumSources,
       nullif(f[34], '') AS NumArticles,
       nullif(f[35], '') AS AvgTone,
       nullif(f[36], '') AS Actor1Geo_Type,
       nullif(f[37], '') AS Actor1Geo_FullName,
       nullif(f[38], '') AS Actor1Geo_CountryCode,
       nullif(f[39], '') AS Actor1Geo_ADM1Code,
       nullif(f[40], '') AS Actor1Geo_Lat,
       nullif(f[41], '') AS Actor1Geo_Long,
       nullif(f[42], '') AS Actor1Geo_FeatureID,
       nullif(f[43], '') AS Actor2Geo_Type,
       nullif(f[44], '') AS Actor2Geo_FullName,
       nullif(f[45], '') AS Actor2Geo_CountryCode,
       nullif(f[46], '') AS Actor2Geo_ADM1Code,
       nullif(f[47], '') AS Actor2Geo_Lat,
       nullif(f[48], '') AS Actor2Geo_Long,
       nullif(f[49], '') AS Actor2Geo_FeatureID,
       nullif(f[50], '') AS ActionGeo_Type,
       nullif(f[51], '') AS ActionGeo_FullName,
       nullif(f[52], '') AS ActionGeo_CountryCode,
       nullif(f[53], '') AS ActionGeo_ADM1Code,
       nullif(f[54], '') AS ActionGeo_Lat,
       nullif(f[55], '') AS ActionGeo_Long,
       nullif(f[56], '') AS ActionGeo_FeatureID,
       nullif(f[57], '') AS DATEADDED,
       nullif(f[58], '') AS SOURCEURL
    FROM verdicts WHERE kind = 'export' AND verdict = 'ok'
),
mt AS (
    SELECT nullif(f[1], '') AS GLOBALEVENTID,
       nullif(f[2], '') AS EventTimeDate,
       nullif(f[3], '') AS MentionTimeDate,
       nullif(f[4], '') AS MentionType,
       nullif(f[5], '') AS MentionSourceName,
       nullif(f[6], '') AS MentionIdentifier,
       nullif(f[7], '') AS SentenceID,
       nullif(f[8], '') AS Actor1CharOffset,
       nullif(f[9], '') AS Actor2CharOffset,
       nullif(f[10], '') AS ActionCharOffset,
       nullif(f[11], '') AS InRawText,
       TRY_CAST(nullif(f[12], '') AS INTEGER) AS Confidence,
       nullif(f[13], '') AS MentionDocLen,
       nullif(f[14], '') AS MentionDocTone,
       nullif(f[15], '') AS MentionDocTranslationInfo,
       nullif(f[16], '') AS Extras
    FROM verdicts WHERE kind = 'mentions' AND verdict = 'ok'
),
qualified AS (
    SELECT GLOBALEVENTID, MonthYear, Year, Actor1Type1Code, substring(Actor1Geo_ADM1Code, 3, 2) AS state,
           CAST((GoldsteinScale + 10) * 100 / 20 AS DOUBLE) AS GoldsteinScale_norm
    FROM ev
    WHERE Actor1Geo_CountryCode = 'US' AND Actor1Code <> 'null'
      AND Actor1Type1Code IN ('COP', 'GOV', 'AGR', 'BUS', 'DEV', 'EDU', 'ENV', 'HLH', 'MED', 'NGO')
      AND substring(Actor1Geo_ADM1Code, 3, 2) <> ''
),
confidence AS (SELECT GLOBALEVENTID, avg(Confidence) AS avg_confidence FROM mt GROUP BY 1)
SELECT state, TRY_CAST(Year AS INTEGER) AS year, CASE WHEN regexp_full_match(MonthYear, '[0-9]{6}') THEN CAST(try_strptime(MonthYear, '%Y%m') AS DATE) END AS monthyear,
       Actor1Type1Code AS actor1type1code, CAST(count(DISTINCT GLOBALEVENTID) AS INTEGER) AS event_counts,
       sum(GoldsteinScale_norm) AS goldsteinscale_norm_sum, sum(avg_confidence) AS confidence_sum
FROM qualified JOIN confidence USING (GLOBALEVENTID)
GROUP BY 1, 2, 3, 4
