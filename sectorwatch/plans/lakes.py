"""Lake jobs: landing events and mentions, month reads with pruning, the monthly refresh
and the served table's upkeep.

Every job writes under folders it is given, or under fresh folders of the session's
shared work root, and returns what it wrote as read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorwatch.operators import events as ev
from sectorwatch.operators import mentions as mn
from sectorwatch.operators import summary
from sectorwatch.plans.summaries import DEFAULT_MONTH, backfill, monthly_summary, summarise_month, yyyymm
from sectorwatch.schemas import EVENT_FIELDS, MENTION_FIELDS
from sectorwatch.sinks import lake as lake_sink
from sectorwatch.sinks import served as served_sink
from sectorwatch.sources import feed, lakes, raw, tables
from sectorwatch.workspace import new_folder


def _as_ints(*columns, names=None):
    """Partition columns as ints: folder values that are not numbers read as NULL."""
    names = names or columns
    return [F.col(c).try_cast("int").alias(n) for c, n in zip(columns, names)]


def sink_events_lake(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Append all events to a Year/Month/Day Parquet lake and read it back."""
    lake = lake or new_folder(spark, "event-lake")
    lake_sink.append_events(tables.events(spark, root), lake)
    cols = [c for c in EVENT_FIELDS if c != "Year"]
    return lakes.read_lake(spark, lake).select(*cols, *_as_ints("Year", "Month", "Day"))


def lake_file_counts(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Files, rows and bytes per Year/Month/Day folder of the event lake.

    Without a given lake, all events are first appended to a fresh one. Counts come from
    each row's file metadata, so the check reads no data columns.
    """
    if lake is None:
        lake = new_folder(spark, "event-lake")
        lake_sink.append_events(tables.events(spark, root), lake)
    files = (lakes.read_lake(spark, lake)
             .select(*_as_ints("Year", "Month", "Day"), F.col("_metadata.file_path").alias("_path"),
                     F.col("_metadata.file_size").alias("_bytes"))
             .groupBy("Year", "Month", "Day", "_path")
             .agg(F.count(F.lit(1)).alias("_rows"), F.max("_bytes").alias("_bytes")))
    return files.groupBy("Year", "Month", "Day").agg(
        F.count(F.lit(1)).alias("files"), F.sum("_rows").alias("rows"), F.sum("_bytes").alias("bytes"))


def sink_mentions_lake(spark: SparkSession, root: str, lake: str | None = None, depth: int = 5) -> DataFrame:
    """Append all mentions to a lake partitioned by mention time and read it back."""
    lake = lake or new_folder(spark, "mention-lake")
    lake_sink.append_mentions(tables.mentions(spark, root), lake, depth)
    parts = list(lake_sink.MENTION_PARTITIONS[:depth])
    return lakes.read_lake(spark, lake).select(*MENTION_FIELDS, *_as_ints(*parts))


def land_month_idempotent(spark: SparkSession, root: str, month: str = DEFAULT_MONTH,
                          lake: str | None = None, runs: int = 2) -> DataFrame:
    """Land one publication month into the event lake ``runs`` times; read that batch back."""
    m = yyyymm(month)
    lake = lake or new_folder(spark, "landed-events")
    events = tables.events(spark, root).select("GLOBALEVENTID", "SQLDATE", "DATEADDED")
    for _ in range(runs):
        lake_sink.land_event_batches(events, lake, months=[m])
    return (lakes.read_lake(spark, lake).where(F.col(lake_sink.BATCH_COLUMN) == int(m))
                 .select("GLOBALEVENTID", "SQLDATE", "DATEADDED",
                         *_as_ints("event_year", "event_month", "event_day", names=("Year", "Month", "Day")),
                         F.col(lake_sink.BATCH_COLUMN).try_cast("int").alias(lake_sink.BATCH_COLUMN)))


def _landed_event_lake(spark: SparkSession, root: str, through: str | None = None) -> str:
    lake = new_folder(spark, "landed-events")
    lake_sink.land_event_batches(tables.events(spark, root), lake, through=through)
    return lake


def qualified_events_month(spark: SparkSession, root: str, month: str = DEFAULT_MONTH,
                           lake: str | None = None) -> DataFrame:
    """Qualified events of one event month, read from the event lake's month folders only."""
    m = yyyymm(month)
    lake = lake or _landed_event_lake(spark, root)
    rows = lakes.events_of_month(lakes.event_lake_month(spark, lake, m), m)
    return ev.qualify_events(rows)


def filter_mentions_month(spark: SparkSession, root: str, month: str = DEFAULT_MONTH,
                          lake: str | None = None) -> DataFrame:
    """Mentions made in one month, read from the mention lake's month folders only."""
    m = yyyymm(month)
    if lake is None:
        lake = new_folder(spark, "mention-lake")
        lake_sink.append_mentions(tables.mentions(spark, root), lake)
    return lakes.mentions_of_month(lakes.mention_lake_month(spark, lake, m), m).select(*MENTION_FIELDS)


def compact_mention_lake(spark: SparkSession, root: str, source_lake: str | None = None,
                         target: str | None = None, view: str = "mention_lake") -> DataFrame:
    """Rewrite a minute-partitioned mention lake into day partitions and switch the readers' view to it.

    Readers use ``view``. It shows the minute lake until the day lake is complete.
    """
    if source_lake is None:
        source_lake = new_folder(spark, "mention-lake")
        lake_sink.append_mentions(tables.mentions(spark, root), source_lake)
    lake_sink.show_mentions(spark, view, source_lake)
    target = target or new_folder(spark, "mention-lake-daily")
    lake_sink.compact(lakes.read_lake(spark, source_lake), target)
    lake_sink.show_mentions(spark, view, target)
    return spark.table(view)


# ---- monthly refresh ----

def refresh_month(spark: SparkSession, events: DataFrame, mentions: DataFrame, month: str,
                  event_lake: str, mention_lake: str, summary_store: str) -> DataFrame:
    """The monthly job: land the month's published files, summarise it, replace it in the store.

    Events published in the month land under their event dates (late events land in old
    day folders, tagged with this batch month); the month's mentions land under their
    mention time. The summary reads only the month's folders of both lakes, and only
    batches published by the month's end. Every step replaces exactly what it wrote
    before, so running the same month again changes nothing.
    """
    m = yyyymm(month)
    lake_sink.land_event_batches(events, event_lake, months=[m])
    lake_sink.land_mention_months(mentions, mention_lake, months=[m])
    month_events = lakes.events_of_month(lakes.event_lake_month(spark, event_lake, m), m, published_by=True)
    month_mentions = lakes.mentions_of_month(lakes.mention_lake_month(spark, mention_lake, m), m)
    joined = summary.attach_confidence(ev.qualify_events(month_events), mn.mean_confidence(month_mentions))
    rows = summarise_month(joined, m)
    first_day = f"{m[:4]}-{m[4:]}-01"
    served_sink.replace_month(spark, rows, summary_store, first_day)
    return served_sink.read_parquet(spark, summary_store).where(
        F.col("monthyear") == F.lit(first_day).cast("date"))


def refresh_month_from_files(spark: SparkSession, feed_folder: str, month: str, event_lake: str,
                             mention_lake: str, summary_store: str, quarantine: str) -> DataFrame:
    """The monthly job over unzipped feed files: read the month's files by name prefix,
    quarantine rejected lines, land the parsed rows and replace the month's summary.
    """
    m = yyyymm(month)
    lines = raw.read_feed_files(spark, feed_folder, month=m)
    feed.rejected_lines(lines).write.mode("append").partitionBy("verdict").parquet(quarantine)
    events = feed.parse_events(lines, keep_position=False)
    mentions = feed.parse_mentions(lines, keep_position=False)
    return refresh_month(spark, events, mentions, m, event_lake, mention_lake, summary_store)


def monthly_refresh(spark: SparkSession, root: str, month: str = DEFAULT_MONTH,
                    event_lake: str | None = None, mention_lake: str | None = None,
                    summary_store: str | None = None) -> DataFrame:
    """Monthly refresh of one month from the stored event and mention tables.

    Without given lakes, fresh lakes are first caught up with every batch published
    before the month, as earlier monthly runs would have left them.
    """
    m = yyyymm(month)
    events, mentions = tables.events(spark, root), tables.mentions(spark, root)
    if event_lake is None:
        event_lake = new_folder(spark, "landed-events")
        previous = f"{int(m[:4]) - 1}12" if m[4:] == "01" else f"{m[:4]}{int(m[4:]) - 1:02d}"
        lake_sink.land_event_batches(events, event_lake, through=previous)
    mention_lake = mention_lake or new_folder(spark, "landed-mentions")
    summary_store = summary_store or new_folder(spark, "summary-store")
    result = refresh_month(spark, events, mentions, m, event_lake, mention_lake, summary_store)
    return result.select("state", "year", "monthyear", "actor1type1code", "event_counts",
                         "goldsteinscale_norm_sum", "confidence_sum")


# ---- served table upkeep ----

def _copy_served(spark: SparkSession, root: str) -> str:
    store = new_folder(spark, "served")
    served_sink.append_parquet(tables.served_trends(spark, root), store)
    return store


def publish_served_summary(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Append a fresh backfill summary to the served table and read the table back.

    Without a given store, the served table is first copied into a fresh store.
    """
    store = store or _copy_served(spark, root)
    served_sink.append_parquet(backfill(tables.events(spark, root), tables.mentions(spark, root)), store)
    return served_sink.read_parquet(spark, store).select(
        "state", "year", "monthyear", "actor1type1code", "event_counts",
        "goldsteinscale_norm_sum", "confidence_sum")


def replace_served_month(spark: SparkSession, root: str, month: str = DEFAULT_MONTH,
                         store: str | None = None, runs: int = 2) -> DataFrame:
    """Replace one month of the served table with monthly-refresh rows, ``runs`` times."""
    m = yyyymm(month)
    store = store or _copy_served(spark, root)
    computed = new_folder(spark, "month-summary")
    monthly_summary(tables.events(spark, root), tables.mentions(spark, root), m).write.parquet(computed)
    rows = spark.read.parquet(computed)
    for _ in range(runs):
        served_sink.replace_month(spark, rows, store, f"{m[:4]}-{m[4:]}-01")
    return served_sink.read_parquet(spark, store).select(
        "state", "year", "monthyear", "actor1type1code", "event_counts",
        "goldsteinscale_norm_sum", "confidence_sum")
