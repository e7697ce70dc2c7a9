"""Streaming jobs over the stored tables, each run until it has caught up with its input.

Each job reads its table(s) as a file stream, processes everything present in as
many micro-batches as the source yields (``availableNow``), stops, and returns the
current result as read from its output. Checkpoints and outputs go to fresh folders
of the session's shared work root unless given; rerunning with the same folders
processes only files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sectorwatch.sources import raw, tables
from sectorwatch.streaming import aggregates, landing, summary
from sectorwatch.streaming.common import run_until_caught_up, stream_table
from sectorwatch.workspace import new_folder


def _folders(spark: SparkSession, label: str, out: str | None, checkpoint: str | None):
    run = new_folder(spark, label)
    return out or f"{run}/out", checkpoint or f"{run}/checkpoint"


def stream_event_confidence(spark: SparkSession, root: str, out: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """Running mention count and mean confidence per event from the mention stream."""
    out, checkpoint = _folders(spark, "stream-confidence", out, checkpoint)
    source = stream_table(spark, tables.table_path(root, tables.MENTIONS))
    run_until_caught_up(aggregates.start_event_confidence(source, out, checkpoint))
    return aggregates.event_confidence_view(spark, out)


def stream_dedup_events(spark: SparkSession, root: str, out: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """One row per event id from the event stream: its earliest delivery."""
    out, checkpoint = _folders(spark, "stream-dedup", out, checkpoint)
    source = stream_table(spark, tables.table_path(root, tables.EVENTS))
    run_until_caught_up(aggregates.start_event_dedup(source, out, checkpoint))
    return aggregates.event_dedup_view(spark, out)


def stream_mention_counts(spark: SparkSession, root: str, out: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Mentions and distinct events per source in 15-minute windows of mention time."""
    out, checkpoint = _folders(spark, "stream-counts", out, checkpoint)
    source = stream_table(spark, tables.table_path(root, tables.MENTIONS))
    run_until_caught_up(aggregates.start_mention_counts(source, out, checkpoint))
    return aggregates.mention_counts_view(spark, out)


def stream_sector_summary(spark: SparkSession, root: str, out: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """The state-month-sector summary maintained from the event and mention streams."""
    out, checkpoint = _folders(spark, "stream-summary", out, checkpoint)
    events = stream_table(spark, tables.table_path(root, tables.EVENTS))
    mentions = stream_table(spark, tables.table_path(root, tables.MENTIONS))
    run_until_caught_up(summary.start_sector_summary(events, mentions, out, checkpoint))
    return summary.sector_summary_view(spark, out)


def stream_late_cutoff_summary(spark: SparkSession, root: str, delay_days: int = 45,
                               out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Sector summary whose months close after a watermark delay; later arrivals are discarded."""
    out, checkpoint = _folders(spark, "stream-cutoff", out, checkpoint)
    events = stream_table(spark, tables.table_path(root, tables.EVENTS))
    mentions = stream_table(spark, tables.table_path(root, tables.MENTIONS))
    run_until_caught_up(summary.start_late_cutoff_summary(events, mentions, out, checkpoint, delay_days))
    return summary.late_cutoff_view(spark, out)


def land_new_files(spark: SparkSession, root: str, lake_root: str | None = None,
                   checkpoint: str | None = None) -> DataFrame:
    """Land newly arrived raw feed lines into lakes of their own, once each."""
    lake_root, checkpoint = _folders(spark, "landing", lake_root, checkpoint)
    source = stream_table(spark, tables.table_path(root, tables.FEED_LINES))
    run_until_caught_up(landing.start_landing(source, lake_root, checkpoint))
    return landing.landed_lines(spark, lake_root)


def land_new_archives(spark: SparkSession, root: str, zone: str | None = None,
                      report: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Unpack fetched archives as they arrive into the raw zone, each once; read the zone back."""
    run = new_folder(spark, "archive-landing")
    zone, report, checkpoint = zone or f"{run}/zone", report or f"{run}/bad-archives", \
        checkpoint or f"{run}/checkpoint"
    fetched = stream_table(spark, tables.table_path(root, tables.FEED_ARCHIVES))
    run_until_caught_up(landing.start_archive_landing(fetched, zone, report, checkpoint))
    return raw.read_raw_zone(spark, zone)
