"""Writers for the date-partitioned Parquet lakes and the raw text zone.

Placement: before a partitioned write the rows are rebalanced on the partition
columns, so each partition value goes to one writer (few files per folder) while
adaptive execution still splits a value that holds an outsized share of the rows.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorwatch.functions.columns import (
    event_date_parts,
    in_months,
    mention_time_parts,
    month_at_most,
    month_prefix,
)
from sectorwatch.schemas import MENTION_FIELDS
from sectorwatch.sources.feed import file_kind, file_stamp

# Lake files are zstd-compressed: about 30% smaller than snappy on the feed tables, so
# less storage and scan I/O, and no slower to write.
LAKE_CODEC = "zstd"

EVENT_PARTITIONS = ("Year", "Month", "Day")
MENTION_PARTITIONS = ("Year", "Month", "Day", "Hour", "Minute")
BATCH_COLUMN = "batch_month"
# Event-date partitions of the landed lake, named apart from the feed's own Year column.
LANDED_PARTITIONS = ("event_year", "event_month", "event_day")


def cluster_for_write(df: DataFrame, columns) -> DataFrame:
    """Group rows by partition values ahead of a partitioned write (skew-aware)."""
    return df.hint("rebalance", *columns)


def _empty_as_null(c):
    return F.nullif(c, F.lit(""))


def events_with_partitions(events: DataFrame) -> DataFrame:
    """Events plus Month and Day texts from SQLDATE; Year is the feed's own column."""
    parts = event_date_parts("SQLDATE")
    return (events.withColumn("Year", _empty_as_null(F.col("Year")))
                  .withColumn("Month", _empty_as_null(parts["Month"]))
                  .withColumn("Day", _empty_as_null(parts["Day"])))


def append_events(events: DataFrame, lake: str, codec: str = LAKE_CODEC) -> None:
    """Append every event row under Year/Month/Day folders."""
    staged = events_with_partitions(events)
    (cluster_for_write(staged, EVENT_PARTITIONS)
        .write.mode("append").option("compression", codec).partitionBy(*EVENT_PARTITIONS).parquet(lake))


def mentions_with_partitions(mentions: DataFrame, depth: int = 5) -> DataFrame:
    """Mentions plus the first ``depth`` time parts of MentionTimeDate as partition texts."""
    out = mentions
    for name, c in mention_time_parts("MentionTimeDate", depth).items():
        out = out.withColumn(name, _empty_as_null(c))
    return out


def append_mentions(mentions: DataFrame, lake: str, depth: int = 5, codec: str = LAKE_CODEC) -> None:
    """Append every mention row under Year/Month/... folders, ``depth`` levels deep (1-5)."""
    if not 1 <= depth <= len(MENTION_PARTITIONS):
        raise ValueError(f"depth must be 1..{len(MENTION_PARTITIONS)}, got {depth}")
    cols = MENTION_PARTITIONS[:depth]
    staged = mentions_with_partitions(mentions, depth)
    (cluster_for_write(staged, cols).write.mode("append").option("compression", codec)
        .partitionBy(*cols).parquet(lake))


def _stored_files(spark: SparkSession, lake: str, folders) -> set[str]:
    """The data files in the lake folders that the given patterns name."""
    found: set[str] = set()
    for folder in folders:
        try:
            found.update(spark.read.schema("GLOBALEVENTID string").parquet(f"{lake.rstrip('/')}/{folder}").inputFiles())
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
    return found


def _replace_folders(rows: DataFrame, lake: str, columns, codec: str, folders) -> None:
    """Write rows by the partition columns; of what the named folders held before, nothing stays.

    The write replaces every partition that has new rows. A file that outlives it belongs to a
    partition without any, so that partition is then overwritten with an empty file.
    """
    spark = rows.sparkSession
    before = _stored_files(spark, lake, folders)
    (cluster_for_write(rows, columns)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", codec)
        .partitionBy(*columns).parquet(lake))
    outdated = before & _stored_files(spark, lake, folders) if before else before
    nothing = spark.createDataFrame([], rows.drop(*columns).schema)
    for folder in sorted({file.rsplit("/", 1)[0] for file in outdated}):
        nothing.write.mode("overwrite").option("compression", codec).parquet(unquote(folder))


def land_event_batches(events: DataFrame, lake: str, months=None, through: str | None = None,
                       codec: str = LAKE_CODEC) -> None:
    """Land events by publication month so that a rerun leaves the lake unchanged.

    Each row goes under its event date (event_year, event_month, event_day from
    SQLDATE; the feed's columns are stored unchanged) with its batch
    month (the DATEADDED month) as the last partition level. Only the batch months
    present in the written rows are replaced (dynamic partition overwrite), so late
    events of an old event day landed by another batch are never touched.
    ``months`` picks batch months exactly; ``through`` lands every batch up to a month.
    """
    batch = month_prefix("DATEADDED")
    rows = events
    if months is not None:
        rows = rows.where(in_months("DATEADDED", months))
    if through is not None:
        rows = rows.where(month_at_most("DATEADDED", through))
    staged = (rows.withColumn("event_year", _empty_as_null(F.substring("SQLDATE", 1, 4)))
                  .withColumn("event_month", _empty_as_null(F.substring("SQLDATE", 5, 2)))
                  .withColumn("event_day", _empty_as_null(F.substring("SQLDATE", 7, 2)))
                  .withColumn(BATCH_COLUMN, batch.try_cast("int")))
    _replace_folders(staged, lake, (*LANDED_PARTITIONS, BATCH_COLUMN), codec,
                     [f"*/*/*/{BATCH_COLUMN}={int(m)}" for m in months or ()])


def land_mention_months(mentions: DataFrame, lake: str, months=None, through: str | None = None,
                        depth: int = 5, codec: str = LAKE_CODEC) -> None:
    """Land mentions by mention time; of the given ``months`` the lake then holds exactly these rows.

    ``through`` instead lands every month up to one, to fill a lake.
    """
    if not 2 <= depth <= len(MENTION_PARTITIONS):
        raise ValueError(f"depth must be 2..{len(MENTION_PARTITIONS)} to replace single months, got {depth}")
    rows = mentions.where(F.col("MentionTimeDate").isNotNull())
    if months is not None:
        rows = rows.where(in_months("MentionTimeDate", months))
    if through is not None:
        rows = rows.where(month_at_most("MentionTimeDate", through))
    _replace_folders(mentions_with_partitions(rows, depth), lake, MENTION_PARTITIONS[:depth], codec,
                     ["/".join((f"Year={m[:4]}", f"Month={m[4:]}", *"*" * (depth - 2))) for m in months or ()])


def compact(lake_df: DataFrame, target: str, keep=("Year", "Month", "Day"), codec: str = LAKE_CODEC) -> None:
    """Rewrite a lake into coarser partitions at a new location.

    The source stays untouched. Readers that use a view (``show_mentions``) are switched to
    ``target`` once it is complete.
    """
    drop = [c for c in MENTION_PARTITIONS if c in lake_df.columns and c not in keep]
    staged = lake_df.drop(*drop)
    (cluster_for_write(staged, keep).write.mode("errorifexists").option("compression", codec)
        .partitionBy(*keep).parquet(target))


def show_mentions(spark: SparkSession, view: str, lake: str) -> None:
    """Let a catalog view show the mentions of one lake, whatever its depth.

    The catalog replaces the view in one step, so a reader gets the old lake or the new one,
    each complete. A read that has begun goes on with the files of its lake.
    """
    days = ", ".join(f"TRY_CAST({c} AS INT) AS {c}" for c in ("Year", "Month", "Day"))
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {', '.join(MENTION_FIELDS)}, {days} "
              f"FROM parquet.`{lake.replace('`', '``')}`")


# ---- raw text zone ----

def raw_zone_rows(lines: DataFrame) -> DataFrame:
    """Raw lines of event and mention files with their kind and file stamp."""
    return (lines.withColumn("kind", file_kind("file_name"))
                 .where(F.col("kind").isNotNull())
                 .withColumn("stamp", file_stamp("file_name")))


def write_raw_zone(rows: DataFrame, zone: str, replace: bool = False) -> None:
    """Store raw lines as text folders kind=<kind>/stamp=<stamp>.

    Each stored text line is the feed line's number, a tab, and the feed line exactly as
    it came (trailing carriage returns included), so line numbers survive without
    relying on file order. Rows are rebalanced on (kind, stamp): one writer per feed
    file, and an oversized file is split across writers. With ``replace`` the folders of the
    given files are replaced, so writing a file again stores its lines once.
    """
    staged = rows.select("kind", "stamp",
                         F.concat(F.col("line_no").cast("string"), F.lit("\t"), F.col("line")).alias("value"))
    (cluster_for_write(staged, ("kind", "stamp"))
        .write.mode("overwrite" if replace else "append").option("partitionOverwriteMode", "dynamic")
        .partitionBy("kind", "stamp").option("lineSep", "\n").text(zone))
