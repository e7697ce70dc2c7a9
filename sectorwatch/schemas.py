"""Fixed layouts of the news feed and of the served trend table.

The feed is headerless and positional: a line binds to these names by field order.
Every feed field is a string except the event score (double) and the mention
confidence (int).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Event file layout: the 58 fields of one event line, in feed order.
EVENT_FIELDS = (
    "GLOBALEVENTID", "SQLDATE", "MonthYear", "Year", "FractionDate",
    "Actor1Code", "Actor1Name", "Actor1CountryCode", "Actor1KnownGroupCode",
    "Actor1EthnicCode", "Actor1Religion1Code", "Actor1Religion2Code",
    "Actor1Type1Code", "Actor1Type2Code", "Actor1Type3Code",
    "Actor2Code", "Actor2Name", "Actor2CountryCode", "Actor2KnownGroupCode",
    "Actor2EthnicCode", "Actor2Religion1Code", "Actor2Religion2Code",
    "Actor2Type1Code", "Actor2Type2Code", "Actor2Type3Code",
    "IsRootEvent", "EventCode", "EventBaseCode", "EventRootCode", "QuadClass",
    "GoldsteinScale", "NumMentions", "NumSources", "NumArticles", "AvgTone",
    "Actor1Geo_Type", "Actor1Geo_FullName", "Actor1Geo_CountryCode",
    "Actor1Geo_ADM1Code", "Actor1Geo_Lat", "Actor1Geo_Long", "Actor1Geo_FeatureID",
    "Actor2Geo_Type", "Actor2Geo_FullName", "Actor2Geo_CountryCode",
    "Actor2Geo_ADM1Code", "Actor2Geo_Lat", "Actor2Geo_Long", "Actor2Geo_FeatureID",
    "ActionGeo_Type", "ActionGeo_FullName", "ActionGeo_CountryCode",
    "ActionGeo_ADM1Code", "ActionGeo_Lat", "ActionGeo_Long", "ActionGeo_FeatureID",
    "DATEADDED", "SOURCEURL",
)

# Mention file layout: the 16 fields of one mention line, in feed order.
MENTION_FIELDS = (
    "GLOBALEVENTID", "EventTimeDate", "MentionTimeDate", "MentionType",
    "MentionSourceName", "MentionIdentifier", "SentenceID", "Actor1CharOffset",
    "Actor2CharOffset", "ActionCharOffset", "InRawText", "Confidence",
    "MentionDocLen", "MentionDocTone", "MentionDocTranslationInfo", "Extras",
)

# The one numeric field of each layout, and its type.
EVENT_NUMERIC_FIELD = "GoldsteinScale"
MENTION_NUMERIC_FIELD = "Confidence"


def _layout(fields, numeric_name, numeric_type):
    return T.StructType(
        [T.StructField(f, numeric_type if f == numeric_name else T.StringType(), True)
         for f in fields]
    )


EVENT_SCHEMA = _layout(EVENT_FIELDS, EVENT_NUMERIC_FIELD, T.DoubleType())
MENTION_SCHEMA = _layout(MENTION_FIELDS, MENTION_NUMERIC_FIELD, T.IntegerType())

# Served trend table: one row per (state, month, sector) as the dashboard reads it.
SERVED_COLUMNS = (
    "event_counts", "state", "monthyear", "year", "actor1type1code",
    "goldsteinscale_norm_sum", "confidence_sum",
)
SERVED_SCHEMA = T.StructType([
    T.StructField("event_counts", T.IntegerType(), True),
    T.StructField("state", T.StringType(), True),
    T.StructField("monthyear", T.DateType(), True),
    T.StructField("year", T.IntegerType(), True),
    T.StructField("actor1type1code", T.StringType(), True),
    T.StructField("goldsteinscale_norm_sum", T.DoubleType(), True),
    T.StructField("confidence_sum", T.DoubleType(), True),
])

# Summary as the jobs emit it, in served names and types, key columns first.
SUMMARY_COLUMNS = (
    "state", "year", "monthyear", "actor1type1code",
    "event_counts", "goldsteinscale_norm_sum", "confidence_sum",
)

# Feed kinds, as they appear in file names and manifest urls.
EVENT_KIND = "export"
MENTION_KIND = "mentions"
