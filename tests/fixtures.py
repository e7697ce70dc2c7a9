"""Small hand-built feed tables for tests.

The events and mentions here are made up for the tests: 14 events and 17 mentions
whose summaries were worked out by hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sectorwatch.schemas import EVENT_FIELDS, EVENT_SCHEMA, MENTION_FIELDS, MENTION_SCHEMA

# id, SQLDATE, Actor1Code, sector, country, ADM1 code, score
GOLDEN_EVENTS = [
    ("1", "20200701", "USABUS", "BUS", "US", "USCA", 10.0),
    ("2", "20200715", "USABUS", "BUS", "US", "USCA", -5.0),
    ("3", "20200720", "USAGOV", "GOV", "US", "USCA", 5.0),
    ("4", "20200731", "USABUS", "BUS", "US", "USCA", 0.0),
    ("5", "20200805", "USABUS", "BUS", "US", "USCA", 2.0),
    ("6", "20200710", "USAEDU", "EDU", "US", "USTX", None),
    ("7", "20200710", "USAHLH", "HLH", "US", "USNY", -10.0),
    ("8", "20200710", "USABUS", "BUS", "US", "USCA", 1.0),
    ("9", "20200710", "GBRBUS", "BUS", "UK", "UKH9", 1.0),
    ("10", "20200710", "USABUS", "BUS", "US", "US", 1.0),
    ("11", "20200710", "null", "BUS", "US", "USCA", 1.0),
    ("12", "20200710", None, "BUS", "US", "USCA", 1.0),
    ("13", "20200710", "USAMIL", "MIL", "US", "USCA", 1.0),
    ("14", "20200710", "USABUS", "BUS", "US", None, 1.0),
]

# id, MentionTimeDate, Confidence
GOLDEN_MENTIONS = [
    ("1", "20200701001500", 100),
    ("1", "20200702120000", 50),
    ("1", "20200801000000", 30),
    ("2", "20200715083000", 40),
    ("2", "20200715084500", None),
    ("3", "20200720000000", 100),
    ("4", "20200801001500", 80),
    ("5", "20200805000000", 20),
    ("6", "20200710000000", 70),
    ("7", "20200710000000", None),
] + [(i, "20200710000000", 100) for i in ("9", "10", "11", "12", "13", "14", "99")]


def event_row(eid, sqldate, actor, sector, country, adm1, score, dateadded=None) -> tuple:
    values = dict.fromkeys(EVENT_FIELDS)
    values.update(GLOBALEVENTID=eid, SQLDATE=sqldate, MonthYear=sqldate[:6], Year=sqldate[:4],
                  Actor1Code=actor, Actor1Type1Code=sector, Actor1Geo_CountryCode=country,
                  Actor1Geo_ADM1Code=adm1, GoldsteinScale=score,
                  DATEADDED=dateadded or sqldate + "000000")
    return tuple(values[f] for f in EVENT_FIELDS)


def mention_row(eid, stamp, confidence, source="wire.example.com") -> tuple:
    values = dict.fromkeys(MENTION_FIELDS)
    values.update(GLOBALEVENTID=eid, EventTimeDate=stamp, MentionTimeDate=stamp,
                  MentionSourceName=source, MentionIdentifier=f"https://{source}/{eid}/{stamp}",
                  Confidence=confidence)
    return tuple(values[f] for f in MENTION_FIELDS)


def events_df(spark: SparkSession, rows=GOLDEN_EVENTS) -> DataFrame:
    return spark.createDataFrame([event_row(*r) for r in rows], EVENT_SCHEMA)


def mentions_df(spark: SparkSession, rows=GOLDEN_MENTIONS) -> DataFrame:
    return spark.createDataFrame([mention_row(*r) for r in rows], MENTION_SCHEMA)


def event_line(eid="1", sqldate="20200701", score="1.5", actor="USABUS", extra=None) -> str:
    """A tab-separated event line of the 58-field layout."""
    fields = [""] * len(EVENT_FIELDS)
    pos = {f: i for i, f in enumerate(EVENT_FIELDS)}
    fields[pos["GLOBALEVENTID"]] = eid
    fields[pos["SQLDATE"]] = sqldate
    fields[pos["MonthYear"]] = sqldate[:6]
    fields[pos["Year"]] = sqldate[:4]
    fields[pos["Actor1Code"]] = actor
    fields[pos["Actor1Type1Code"]] = "BUS"
    fields[pos["Actor1Geo_CountryCode"]] = "US"
    fields[pos["Actor1Geo_ADM1Code"]] = "USCA"
    fields[pos["GoldsteinScale"]] = score
    fields[pos["DATEADDED"]] = sqldate + "000000"
    if extra:
        fields.extend(extra)
    return "\t".join(fields)


def mention_line(eid="1", stamp="20200701001500", confidence="50") -> str:
    """A tab-separated mention line of the 16-field layout."""
    fields = [""] * len(MENTION_FIELDS)
    pos = {f: i for i, f in enumerate(MENTION_FIELDS)}
    fields[pos["GLOBALEVENTID"]] = eid
    fields[pos["EventTimeDate"]] = stamp
    fields[pos["MentionTimeDate"]] = stamp
    fields[pos["MentionSourceName"]] = "wire.example.com"
    fields[pos["MentionIdentifier"]] = f"https://wire.example.com/{eid}"
    fields[pos["Confidence"]] = confidence
    return "\t".join(fields)
