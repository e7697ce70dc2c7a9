"""Ingestion jobs: choose files from the manifest, unpack fetched archives, store their lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorwatch.plans.summaries import DEFAULT_MONTH, yyyymm
from sectorwatch.sinks import lake as lake_sink
from sectorwatch.sources import archives, manifest, raw, tables
from sectorwatch.workspace import new_folder


def manifest_parse(spark: SparkSession, root: str) -> DataFrame:
    """File stamp and year-month of every manifest line holding a digit."""
    return manifest.parse_manifest(tables.feed_manifest(spark, root))


def manifest_select(spark: SparkSession, root: str, start: str = DEFAULT_MONTH) -> DataFrame:
    """Event and mention files to fetch from a start month on, with archive and member names."""
    return manifest.select_files(tables.feed_manifest(spark, root), int(yyyymm(start)))


def _unpack_to(spark: SparkSession, fetched: DataFrame, report_out: str) -> DataFrame:
    """Unpack once; write the bad-archive report; return the stored member lines."""
    unpacked = archives.store_unpacked(fetched, new_folder(spark, "unpacked-archives"))
    archives.bad_archives(unpacked).write.mode("append").parquet(report_out)
    return archives.member_lines(unpacked)


def archive_extract(spark: SparkSession, root: str, report: str | None = None) -> DataFrame:
    """Lines of the expected member of every fetched archive; bad archives are reported by path."""
    lines = _unpack_to(spark, tables.feed_archives(spark, root), report or new_folder(spark, "bad-archives"))
    return lines.select("path", "line_no", "line")


def bad_archives(spark: SparkSession, root: str) -> DataFrame:
    """Fetched archives that cannot be unpacked or lack the expected member, with the reason."""
    return archives.inspect(tables.feed_archives(spark, root))


def ingest_feed_archives(spark: SparkSession, root: str, start: str = DEFAULT_MONTH,
                         zone: str | None = None, report: str | None = None) -> DataFrame:
    """Select files from the manifest, unpack their fetched archives and store the lines.

    The lines go to the raw zone under kind/stamp folders; unreadable or incomplete
    archives go to a report. Returns the stored lines as (kind, stamp, line_no, line).
    """
    chosen = manifest.select_files(tables.feed_manifest(spark, root), int(yyyymm(start)))
    fetched = tables.feed_archives(spark, root).withColumn(
        "archive_name", F.substring_index("path", "/", -1))
    wanted = fetched.join(chosen.select("archive_name"), "archive_name", "left_semi")
    run = new_folder(spark, "ingest")
    lines = _unpack_to(spark, wanted.select("path", "content"), report or f"{run}/bad-archives")
    zone = zone or f"{run}/raw-zone"
    lake_sink.write_raw_zone(lines.select("kind", "stamp", "line_no", "line"), zone)
    return raw.read_raw_zone(spark, zone)
