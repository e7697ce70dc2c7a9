"""Jobs that explain the sector trends and tell whether the feed behind them is complete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sectorwatch.operators import comparisons, coverage
from sectorwatch.plans.summaries import DEFAULT_MONTH, yyyymm
from sectorwatch.sources import tables


def sector_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Where each sector stands out: its share of a state's events against its share nationwide, by year."""
    return comparisons.sector_concentration(tables.events(spark, root), tables.mentions(spark, root))


def trend_lead_stories(spark: SparkSession, root: str) -> DataFrame:
    """The three most reported events behind each point of the sector charts."""
    return comparisons.lead_stories(tables.events(spark, root), tables.mentions(spark, root))


def sector_surges(spark: SparkSession, root: str) -> DataFrame:
    """Months in which a state's sector is in the news more or less than in the year before."""
    return comparisons.sector_surges(tables.events(spark, root), tables.mentions(spark, root))


def files_to_fetch(spark: SparkSession, root: str, start: str = DEFAULT_MONTH) -> DataFrame:
    """Published files from a start month on that are still missing, or whose archive is bad."""
    return coverage.files_to_fetch(tables.feed_manifest(spark, root), tables.feed_archives(spark, root), int(yyyymm(start)))


def feed_month_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Whether each month's feed is complete: files expected, published and fetched, and the longest gap."""
    return coverage.month_coverage(tables.feed_manifest(spark, root), tables.feed_archives(spark, root))
