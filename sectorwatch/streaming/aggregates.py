"""Running aggregates over arriving mentions and events; no row is ever dropped as late.

The mean confidence per event is a Spark streaming aggregation: its state lies in the
checkpoint, in RocksDB, so it may outgrow executor memory. The other two keep no state between
batches: each micro-batch is reduced by itself and stored, and the view merges what the batches
left. ``compact_event_dedup`` and ``compact_mention_counts`` merge old batches for good.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sectorwatch.functions.columns import stamp_time
from sectorwatch.streaming.common import changes_since, fold_batches, latest_rows, write_batch

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
STATE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"


def _start(rows: DataFrame, write, checkpoint: str, available_now: bool, mode: str = "append") -> StreamingQuery:
    w = rows.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


# ---- running mean confidence per event ----

def start_event_confidence(mentions: DataFrame, out: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Keep mention count and mean confidence per event as mentions arrive.

    Sets the session's state store to RocksDB unless the session names another one than
    Spark's default. A checkpoint goes on with the store it was begun with.
    """
    conf = mentions.sparkSession.conf
    if conf.get(STATE_STORE_CONF).endswith(".HDFSBackedStateStoreProvider"):
        conf.set(STATE_STORE_CONF, f"{STATE_PACKAGE}.RocksDBStateStoreProvider")
    agg = mentions.groupBy("GLOBALEVENTID").agg(F.count(F.lit(1)).alias("mentions"),
                                                F.avg("Confidence").alias("avg_confidence"))
    return _start(agg, write_batch(out), checkpoint, available_now, mode="update")


def event_confidence_view(spark: SparkSession, out: str, snapshots: str | None = None) -> DataFrame:
    return latest_rows(spark, out, ["GLOBALEVENTID"], snapshots).select(
        "GLOBALEVENTID", "mentions", "avg_confidence")


# ---- one row per event id: the earliest delivery ----

DEDUP_COLUMNS = ("DATEADDED", "SQLDATE", "Actor1Type1Code", "Actor1Geo_ADM1Code", "GoldsteinScale")


def _earliest(deliveries: DataFrame) -> DataFrame:
    """One row per event id: smallest DATEADDED, missing ones last; ties by the other columns."""
    order = F.struct(F.col("DATEADDED").isNull().alias("undated"), *DEDUP_COLUMNS)
    return deliveries.groupBy("GLOBALEVENTID").agg(F.min(order).alias("first")).select(
        "GLOBALEVENTID", *[F.col(f"first.{c}").alias(c) for c in DEDUP_COLUMNS])


def start_event_dedup(events: DataFrame, out: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Store each batch's earliest delivery per event id; the view takes the earliest of all batches."""
    return _start(events.select("GLOBALEVENTID", *DEDUP_COLUMNS), write_batch(out, _earliest), checkpoint, available_now)


def event_dedup_view(spark: SparkSession, out: str, snapshots: str | None = None) -> DataFrame:
    return _earliest(changes_since(spark, out, snapshots))


def compact_event_dedup(spark: SparkSession, out: str, snapshots: str) -> int:
    """Fold all batches so far into a snapshot; returns the batch it covers."""
    return fold_batches(spark, out, snapshots, _earliest)


# ---- mentions per source in 15-minute windows ----

def _counted(mentions: DataFrame) -> DataFrame:
    """Rows per (15-minute window, source, event); rows without a full mention time are skipped.

    The event id stays in the key, so that distinct events can be counted over all batches.
    """
    timed = mentions.withColumn("_t", stamp_time("MentionTimeDate")).where(F.col("_t").isNotNull())
    return (timed.groupBy(F.window("_t", "15 minutes").alias("w"), "MentionSourceName", "GLOBALEVENTID")
                 .agg(F.count(F.lit(1)).alias("n"))
                 .select(F.col("w.start").alias("window_start"), "MentionSourceName", "GLOBALEVENTID", "n"))


def _added(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_start", "MentionSourceName", "GLOBALEVENTID").agg(F.sum("n").alias("n"))


def start_mention_counts(mentions: DataFrame, out: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Store each batch's mention counts per (window, source, event); the view adds them up."""
    rows = mentions.select("MentionTimeDate", "MentionSourceName", "GLOBALEVENTID")
    return _start(rows, write_batch(out, _counted), checkpoint, available_now)


def mention_counts_view(spark: SparkSession, out: str, snapshots: str | None = None) -> DataFrame:
    return (_added(changes_since(spark, out, snapshots)).groupBy("window_start", "MentionSourceName")
            .agg(F.sum("n").alias("mentions"), F.count("GLOBALEVENTID").alias("events")))


def compact_mention_counts(spark: SparkSession, out: str, snapshots: str) -> int:
    """Fold all batches so far into a snapshot; returns the batch it covers."""
    return fold_batches(spark, out, snapshots, _added)
