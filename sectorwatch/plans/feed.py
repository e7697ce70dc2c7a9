"""Jobs over raw feed lines: validation, parsing, file selection and the raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sectorwatch.plans.summaries import DEFAULT_MONTH, backfill, yyyymm
from sectorwatch.schemas import EVENT_FIELDS, EVENT_KIND
from sectorwatch.sinks import lake as lake_sink
from sectorwatch.sinks import served as served_sink
from sectorwatch.sources import feed, raw, tables
from sectorwatch.workspace import new_folder


def write_quarantine(lines: DataFrame, folder: str) -> None:
    """Append rejected lines, with file, line number and verdict, to a quarantine table."""
    feed.rejected_lines(lines).write.mode("append").partitionBy("verdict").parquet(folder)


def validate_feed_lines(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Verdict for every raw line; rejected lines are also written to a quarantine table."""
    lines = tables.feed_lines(spark, root)
    write_quarantine(lines, quarantine or new_folder(spark, "quarantine"))
    return feed.line_verdicts(lines)


def feed_file_quality(spark: SparkSession, root: str) -> DataFrame:
    """Lines read, accepted and rejected per feed file."""
    return feed.file_quality(tables.feed_lines(spark, root))


def scan_tsv_events(spark: SparkSession, root: str) -> DataFrame:
    """Valid event lines under the 58-field layout, with their file and line number."""
    return feed.parse_events(tables.feed_lines(spark, root))


def scan_tsv_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Valid mention lines under the 16-field layout, with their file and line number."""
    return feed.parse_mentions(tables.feed_lines(spark, root))


def repeated_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that repeat within a feed file, which a summary built from raw lines counts again."""
    return feed.repeated_lines_per_file(tables.feed_lines(spark, root))


def scan_glob_events(spark: SparkSession, root: str) -> DataFrame:
    """Lines per event file, whatever the letter case of the file suffix."""
    return feed.lines_per_file(tables.feed_lines(spark, root), EVENT_KIND)


def scan_month_files(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Lines of the feed files published in one month, chosen by zero-padded name prefix."""
    return feed.lines_of_month(tables.feed_lines(spark, root), yyyymm(month))


def union_sources(spark: SparkSession, root: str) -> DataFrame:
    """Stored event history plus the valid event lines of the raw feed, duplicates kept."""
    history = tables.events(spark, root).select(*EVENT_FIELDS)
    fresh = feed.parse_events(tables.feed_lines(spark, root), keep_position=False)
    return history.unionByName(fresh)


def backfill_from_feed(spark: SparkSession, root: str, quarantine: str | None = None,
                       served_store: str | None = None) -> DataFrame:
    """Backfill summary straight from raw feed lines, quarantining rejected lines.

    The summary is computed once into a run folder, appended from there to the served
    store, and returned as stored in the run folder.
    """
    lines = tables.feed_lines(spark, root)
    write_quarantine(lines, quarantine or new_folder(spark, "quarantine"))
    events = feed.parse_events(lines, keep_position=False)
    mentions = feed.parse_mentions(lines, keep_position=False)
    staged = new_folder(spark, "summary")
    served_sink.served_form(backfill(events, mentions)).write.parquet(staged)
    summary = spark.read.parquet(staged)
    served_sink.append_parquet(summary, served_store or new_folder(spark, "served"))
    return summary.select("state", "year", "monthyear", "actor1type1code", "event_counts",
                          "goldsteinscale_norm_sum", "confidence_sum")


def sink_raw_zone(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    """Store raw lines as text by kind and stamp, and read the stored lines back."""
    zone = zone or new_folder(spark, "raw-zone")
    lake_sink.write_raw_zone(lake_sink.raw_zone_rows(tables.feed_lines(spark, root)), zone)
    return raw.read_raw_zone(spark, zone)
