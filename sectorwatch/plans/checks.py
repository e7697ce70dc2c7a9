"""Coverage and data-quality reports over the stored event and mention tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sectorwatch.operators import events as ev
from sectorwatch.operators import quality
from sectorwatch.sources import tables


def duplicate_events(spark: SparkSession, root: str) -> DataFrame:
    """Event ids delivered more than once, and whether the copies are identical."""
    return quality.repeated_events(tables.events(spark, root))


def duplicate_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Exactly repeated mention rows per mention month."""
    return quality.repeated_mentions_by_month(tables.mentions(spark, root))


def orphan_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Mentioned event ids without an event row, which the inner join discards."""
    return quality.orphan_mentions(tables.events(spark, root), tables.mentions(spark, root))


def unmentioned_events(spark: SparkSession, root: str) -> DataFrame:
    """Qualified events no mention refers to, which every summary leaves out."""
    return quality.unmentioned_events(tables.events(spark, root), tables.mentions(spark, root))


def invalid_goldstein_events(spark: SparkSession, root: str) -> DataFrame:
    """Event rows whose score is missing or off the -10..10 scale."""
    return ev.invalid_scores(tables.events(spark, root))


def state_code_check(spark: SparkSession, root: str) -> DataFrame:
    """Qualified rows per derived state code that is not a postal code."""
    return quality.unknown_state_codes(tables.events(spark, root))


def monthly_event_volume(spark: SparkSession, root: str) -> DataFrame:
    """Raw, qualified and mentioned-qualified event volume per event month."""
    return quality.monthly_volume(tables.events(spark, root), tables.mentions(spark, root))


def late_event_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Events published after their event month, per (event month, arrival month)."""
    return quality.late_arrivals(tables.events(spark, root))


def source_mention_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per news source: mention volume, events covered, mean confidence and share."""
    return quality.source_profile(tables.mentions(spark, root))


def event_mention_span(spark: SparkSession, root: str) -> DataFrame:
    """Per event: mentions, sources and the time span they cover."""
    return quality.mention_span(tables.mentions(spark, root))


def most_mentioned_events(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The twenty most mentioned events with their sector and region when known."""
    return quality.most_mentioned(tables.events(spark, root), tables.mentions(spark, root), n)
