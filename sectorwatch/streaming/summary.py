"""The state-month-sector summary maintained from the event and mention streams.

Events and mentions may arrive in any order. Each micro-batch is reduced to a log: its qualified
event rows as they are, and its mentions as one partial sum per event id, so an event that holds a large
share of all mentions adds one row. The log of a batch lies in its own ``batch_id`` folder and
is replaced if the batch is replayed. No state is kept between batches: the summary adds up
the partial sums, joins them to the events and summarises as the batch job does.
``compact_summary_log`` folds old batches, so that reads need not add them up again.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sectorwatch.functions.columns import month_start, safe_ratio
from sectorwatch.operators.events import qualify_events
from sectorwatch.operators.summary import attach_confidence, summarise
from sectorwatch.streaming.common import BATCH_ID, changes_since, fold_batches

EVENT_COLUMNS = ("state", "Year", "MonthYear", "Actor1Type1Code", "GoldsteinScale_norm")
LOG_COLUMNS = ("GLOBALEVENTID", *EVENT_COLUMNS, "conf_sum", "conf_n", "latest_day", "closed_to")
#: Folder beside the batches; readers of the log pass over names that begin with an underscore.
CLOCK = "_clock"


def _merged(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """Both streams in one shape; conf_n is 0 or 1 for a mention and NULL for an event.

    Days are read from the digits of the feed's stamps, which are UTC, whatever the session time zone.
    """
    ev = qualify_events(events).select("GLOBALEVENTID", *EVENT_COLUMNS, F.lit(None).cast("double").alias("conf_sum"),
                                       F.lit(None).cast("long").alias("conf_n"), month_start("MonthYear").alias("latest_day"))
    day = F.substring("MentionTimeDate", 1, 8)
    mt = mentions.select("GLOBALEVENTID", *[F.lit(None).cast(ev.schema[c].dataType).alias(c) for c in EVENT_COLUMNS],
                         F.col("Confidence").cast("double").alias("conf_sum"), F.col("Confidence").isNotNull().cast("long").alias("conf_n"),
                         F.when(day.rlike(r"^[0-9]{8}\z"), F.try_to_date(day, "yyyyMMdd")).alias("latest_day"))
    return ev.unionByName(mt)


def _partial_sums(log: DataFrame, *keys: str) -> DataFrame:
    """The log with its mention rows added up per event id and the given keys."""
    sums = log.where(F.col("conf_n").isNotNull()).groupBy("GLOBALEVENTID", *keys).agg(
        F.sum("conf_sum").alias("conf_sum"), F.sum("conf_n").alias("conf_n"), F.max("latest_day").alias("latest_day"))
    return log.where(F.col("conf_n").isNull()).unionByName(sums, allowMissingColumns=True)


def _latest_day(spark: SparkSession, out: str, batch_id: int, earlier: date | None) -> date | None:
    """The later of a day and the latest one of a batch; days still to come are errors in the feed and never count."""
    own = (spark.read.parquet(f"{out}/{BATCH_ID}={batch_id}").where(F.col("latest_day") <= F.date_add(F.current_date(), 1))
           .agg(F.max("latest_day")).first()[0])
    return max(filter(None, (earlier, own)), default=None)


def _write_log(out: str, delay_days: int | None = None):
    """A ``foreachBatch`` function that stores a batch's log, without events of months that had closed before.

    With ``delay_days`` each batch also leaves the latest day so far, so the next one knows which months
    have closed without reading the log.
    """
    def _write(batch: DataFrame, batch_id: int) -> None:
        spark, latest, closed_to = batch.sparkSession, None, None
        if delay_days is not None and batch_id > 0:
            latest = spark.read.schema("latest_day date").parquet(f"{out}/{CLOCK}/{BATCH_ID}={batch_id - 1}").first()[0]
            closed_to = latest and latest - timedelta(days=delay_days)
        log = _partial_sums(batch).withColumn("closed_to", F.lit(closed_to).cast("date"))
        if closed_to is not None:
            log = log.where(F.col("conf_n").isNotNull() | _open_at(F.col("closed_to")))
        log.select(*LOG_COLUMNS).write.mode("overwrite").parquet(f"{out}/{BATCH_ID}={batch_id}")
        if delay_days is not None:
            clock = spark.createDataFrame([(_latest_day(spark, out, batch_id, latest),)], "latest_day date")
            clock.coalesce(1).write.mode("overwrite").parquet(f"{out}/{CLOCK}/{BATCH_ID}={batch_id}")
    return _write


def _open_at(closed_to):
    """Whether an event row's month had not ended by a day; rows without a month never close."""
    return F.coalesce(F.add_months(month_start("MonthYear"), 1) > closed_to, F.lit(True))


def _start(merged: DataFrame, write, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = merged.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def start_sector_summary(events: DataFrame, mentions: DataFrame, out: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Maintain the summary's log from the two streams; no row is late."""
    return _start(_merged(events, mentions), _write_log(out), checkpoint, available_now)


def compact_summary_log(spark: SparkSession, out: str, snapshots: str) -> int:
    """Fold all batches so far into a snapshot; returns the batch it covers."""
    return fold_batches(spark, out, snapshots, lambda log: _partial_sums(log.drop(BATCH_ID), "closed_to").select(*LOG_COLUMNS))


def sector_summary_view(spark: SparkSession, out: str, snapshots: str | None = None) -> DataFrame:
    """The current summary, from the newest snapshot on."""
    log = changes_since(spark, out, snapshots)
    confidence = (log.where(F.col("conf_n").isNotNull()).groupBy("GLOBALEVENTID")
                  .agg(safe_ratio(F.sum("conf_sum"), F.sum("conf_n")).alias("avg_confidence")))
    return summarise(attach_confidence(log.where(F.col("conf_n").isNull()).select("GLOBALEVENTID", *EVENT_COLUMNS), confidence))


def start_late_cutoff_summary(events: DataFrame, mentions: DataFrame, out: str, checkpoint: str,
                              delay_days: int = 45, available_now: bool = True) -> StreamingQuery:
    """Maintain a summary whose months close, so that later arrivals no longer change them.

    A month closes once the latest day seen in earlier batches (event month starts and mention
    days), less ``delay_days``, has reached its end. Until then all of its rows count. A day later than
    tomorrow is an error in the feed and closes nothing.
    """
    return _start(_merged(events, mentions), _write_log(out, delay_days), checkpoint, available_now)


def late_cutoff_view(spark: SparkSession, out: str, snapshots: str | None = None) -> DataFrame:
    """The current summary of open and closed months: a mention counts if its event's month was open when it came."""
    log = changes_since(spark, out, snapshots)
    events = log.where(F.col("conf_n").isNull()).select("GLOBALEVENTID", *EVENT_COLUMNS)
    partial = log.where(F.col("conf_n").isNotNull()).select("GLOBALEVENTID", "conf_sum", "conf_n", "closed_to")
    in_time = F.col("closed_to").isNull() | _open_at(F.col("closed_to"))
    confidence = (events.select("GLOBALEVENTID", F.coalesce("MonthYear", F.lit("")).alias("MonthYear")).distinct()
                  .join(partial, "GLOBALEVENTID").where(in_time).groupBy("GLOBALEVENTID", "MonthYear")
                  .agg(safe_ratio(F.sum("conf_sum"), F.sum("conf_n")).alias("avg_confidence"))
                  .withColumnRenamed("MonthYear", "_month"))
    joined = events.withColumn("_month", F.coalesce("MonthYear", F.lit(""))).join(confidence, ["GLOBALEVENTID", "_month"])
    return summarise(joined)
