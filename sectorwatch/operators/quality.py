"""Data-quality and coverage checks on the feed tables.

These surface what the summary silently loses or distorts: repeated deliveries,
orphan and repeated mentions, unmentioned events, scores off the scale, unknown
state codes and events that arrive after their month was summarised.

Every per-event check aggregates mentions to one row per event id *before* any
join, so an event holding a large share of all mentions never lands whole in one
join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorwatch.functions.columns import month_prefix, month_start, row_digest
from sectorwatch.operators.events import qualified_condition, qualify_events
from sectorwatch.sources.dimensions import STATE_CODES


def repeated_events(events: DataFrame) -> DataFrame:
    """Event ids delivered more than once: copies, distinct versions, first and last DATEADDED.

    Versions are told apart by a digest of all 58 columns, so only the id, the digest
    and DATEADDED are shuffled.
    """
    keyed = events.select("GLOBALEVENTID", "DATEADDED", row_digest(events).alias("_row"))
    versions = keyed.groupBy("GLOBALEVENTID", "_row").agg(
        F.count(F.lit(1)).alias("_n"), F.min("DATEADDED").alias("_first"), F.max("DATEADDED").alias("_last"))
    return (versions.groupBy("GLOBALEVENTID")
                    .agg(F.sum("_n").alias("copies"),
                         F.count(F.lit(1)).alias("versions"),
                         F.min("_first").alias("first_added"),
                         F.max("_last").alias("last_added"))
                    .where(F.col("copies") > 1)
                    .select("GLOBALEVENTID", "copies", "versions",
                            (F.col("versions") == 1).alias("identical"), "first_added", "last_added"))


def repeated_mentions_by_month(mentions: DataFrame) -> DataFrame:
    """Per mention month: rows, distinct rows and extra copies of exactly repeated rows.

    Rows are compared through a digest of all 16 columns (see ``row_digest``).
    """
    keyed = mentions.select(month_prefix("MentionTimeDate").alias("month"), row_digest(mentions).alias("_row"))
    versions = keyed.groupBy("month", "_row").agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy("month")
                    .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
                    .withColumn("extra_copies", F.col("rows") - F.col("distinct_rows")))


def orphan_mentions(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """Mentioned event ids with no event row: mention count and first/last mention time."""
    per_event = mentions.groupBy("GLOBALEVENTID").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.min("MentionTimeDate").alias("first_mention"),
        F.max("MentionTimeDate").alias("last_mention"))
    known = events.select("GLOBALEVENTID")
    return per_event.join(known, "GLOBALEVENTID", "left_anti")


def unmentioned_events(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """Qualified event ids that no mention refers to, described by their earliest qualified row."""
    q = qualify_events(events, extra_columns=("DATEADDED",))
    first = (q.groupBy("GLOBALEVENTID")
              .agg(F.min(F.struct("DATEADDED", "SQLDATE", "state", "Actor1Type1Code")).alias("_r")))
    mentioned = mentions.select("GLOBALEVENTID").distinct()
    return (first.join(mentioned, "GLOBALEVENTID", "left_anti")
                 .select("GLOBALEVENTID", "_r.state", "_r.Actor1Type1Code", "_r.SQLDATE"))


def unknown_state_codes(events: DataFrame, valid_codes=STATE_CODES) -> DataFrame:
    """Qualified rows per derived state code that is not a valid postal code."""
    q = qualify_events(events)
    return (q.where(~F.col("state").isin(*valid_codes))
             .groupBy("state")
             .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("GLOBALEVENTID").alias("events")))


def monthly_volume(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """Per event month: raw rows, qualified rows, and qualified events with at least one mention."""
    mentioned = mentions.select("GLOBALEVENTID").distinct().withColumn("_mentioned", F.lit(True))
    base = events.select(month_prefix("SQLDATE").alias("month"), "GLOBALEVENTID",
                         qualified_condition().alias("_q"))
    flagged = base.join(mentioned, "GLOBALEVENTID", "left")
    hit = F.coalesce(F.col("_q"), F.lit(False)) & F.col("_mentioned").isNotNull()
    return (flagged.groupBy("month")
                   .agg(F.count(F.lit(1)).alias("rows"),
                        F.count_if(F.coalesce(F.col("_q"), F.lit(False))).alias("qualified_rows"),
                        F.count_distinct(F.when(hit, F.col("GLOBALEVENTID"))).alias("mentioned_events")))


def late_arrivals(events: DataFrame) -> DataFrame:
    """Rows published in a later month than their event month, per (event month, arrival month)."""
    e = events.select(month_prefix("SQLDATE").alias("event_month"),
                      month_prefix("DATEADDED").alias("arrival_month"), "GLOBALEVENTID")
    return (e.where(F.col("event_month") < F.col("arrival_month"))
             .groupBy("event_month", "arrival_month")
             .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("GLOBALEVENTID").alias("events")))


def source_profile(mentions: DataFrame) -> DataFrame:
    """Per news source: mention rows, distinct events, mean confidence and share of all rows."""
    total = mentions.select(F.count(F.lit(1))).scalar()
    g = mentions.groupBy("MentionSourceName").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count_distinct("GLOBALEVENTID").alias("events"),
        F.avg("Confidence").alias("mean_confidence"))
    return g.withColumn("share", F.col("mentions") * F.lit(100.0) / total)


def mention_span(mentions: DataFrame) -> DataFrame:
    """Per event: mention rows, distinct sources, first/last full stamp and distinct months covered."""
    full = F.when(F.length("MentionTimeDate") == 14, F.col("MentionTimeDate"))
    # The calendar bounds an event's months, so a set of them is small; a second distinct
    # count would copy every row before the shuffle.
    return mentions.groupBy("GLOBALEVENTID").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count_distinct("MentionSourceName").alias("sources"),
        F.min(full).alias("first_mention"),
        F.max(full).alias("last_mention"),
        F.size(F.collect_set(F.substring(full, 1, 6))).cast("long").alias("months"))


def most_mentioned(events: DataFrame, mentions: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` events with most mention rows, ranked, with sector and region when known.

    The ranking keeps only ``n`` rows per task before merging. The attributes come from
    each listed id's latest event row (largest DATEADDED; ties: smallest sector, then
    smallest region, NULLs last), picked by two aggregations rather than a window, so
    an id with very many event rows is combined map-side like any other.
    """
    counts = mentions.groupBy("GLOBALEVENTID").agg(F.count(F.lit(1)).alias("mentions"))
    top = counts.orderBy(F.col("mentions").desc(), F.col("GLOBALEVENTID").asc()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("mentions").desc(), F.col("GLOBALEVENTID").asc())).cast("int"))
    attrs = (events.join(F.broadcast(top.select("GLOBALEVENTID")), "GLOBALEVENTID", "left_semi")
                   .select("GLOBALEVENTID", "DATEADDED", "Actor1Type1Code", "Actor1Geo_ADM1Code"))
    newest = attrs.groupBy("GLOBALEVENTID").agg(F.max("DATEADDED").alias("DATEADDED"))
    order_key = F.struct(F.col("Actor1Type1Code").isNull(), "Actor1Type1Code",
                         F.col("Actor1Geo_ADM1Code").isNull(), "Actor1Geo_ADM1Code")
    latest = (attrs.join(newest, ["GLOBALEVENTID", "DATEADDED"], "left_semi")
                   .groupBy("GLOBALEVENTID").agg(F.min(order_key).alias("_k"))
                   .select("GLOBALEVENTID", F.col("_k.Actor1Type1Code").alias("Actor1Type1Code"),
                           F.col("_k.Actor1Geo_ADM1Code").alias("Actor1Geo_ADM1Code")))
    return (ranked.join(latest, "GLOBALEVENTID", "left")
                  .select("rank", "GLOBALEVENTID", "mentions", "Actor1Type1Code", "Actor1Geo_ADM1Code"))


def source_reach(events: DataFrame, mentions: DataFrame, rsd: float = 0.05) -> DataFrame:
    """Estimated distinct sources and exact distinct mention rows per (state, monthyear).

    Mentions are first made distinct by (event, row digest), a shuffle of narrow rows
    that also spreads a hot event across tasks, then reduced to one row per event
    holding its distinct-row count and a mergeable HyperLogLog sketch of its sources.
    Only these per-event rows meet the qualified events, and the sketches are unioned
    per state and month.
    """
    lg_k = _lg_config_k(rsd)
    keyed = mentions.select("GLOBALEVENTID", "MentionSourceName", row_digest(mentions).alias("_row"))
    per_event = (keyed.dropDuplicates(["GLOBALEVENTID", "_row"])
                 .groupBy("GLOBALEVENTID")
                 .agg(F.count(F.lit(1)).alias("_rows"),
                      F.hll_sketch_agg("MentionSourceName", lg_k).alias("_sketch")))
    groups = (qualify_events(events)
              .select("GLOBALEVENTID", "state", month_start("MonthYear").alias("monthyear"))
              .distinct())
    joined = groups.join(per_event, "GLOBALEVENTID", "inner")
    return (joined.groupBy("state", "monthyear")
                  .agg(F.hll_sketch_estimate(F.hll_union_agg("_sketch")).alias("sources"),
                       F.sum("_rows").alias("mentions")))


def _lg_config_k(rsd: float) -> int:
    # HLL relative error is about 1.04 / sqrt(2 ** lg_k); pick the smallest lg_k meeting rsd.
    lg = 4
    while lg < 21 and 1.04 / (2 ** (lg / 2)) > rsd:
        lg += 1
    return lg
