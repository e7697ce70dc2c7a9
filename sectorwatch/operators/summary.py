"""Joining event confidence to qualified events and summarising by state, month and sector.

Plan shape at scale: mentions are aggregated to one row per event (shuffle on the
event id), then joined to the qualified events on that id. The join's output is
already hash-partitioned by the event id, which satisfies the first step of the
distinct count (grouping by keys plus id), so only the small per-group partials
shuffle again. No side is broadcast by hint; adaptive execution turns the join into
a broadcast at run time when one side proves small (for example a single month).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorwatch.functions.columns import month_start

# Grouping keys of the summary as computed from the feed columns.
FEED_KEYS = ("state", "Year", "MonthYear", "Actor1Type1Code")
# The same keys in served names.
SERVED_KEYS = ("state", "year", "monthyear", "actor1type1code")


def attach_confidence(qualified: DataFrame, confidence: DataFrame, name: str = "avg_confidence") -> DataFrame:
    """Inner equi-join on GLOBALEVENTID: events never mentioned and orphan mentions drop.

    ``confidence`` has one row per event id, so each qualified event row appears once.
    """
    conf = confidence.select("GLOBALEVENTID", F.col(confidence.columns[-1]).alias(name))
    return qualified.join(conf, "GLOBALEVENTID", "inner")


def _count_expr(exact: bool, rsd: float):
    if exact:
        return F.count_distinct("GLOBALEVENTID")
    return F.approx_count_distinct("GLOBALEVENTID", rsd)


def summarise_feed_keys(joined: DataFrame, exact: bool = True, rsd: float = 0.05,
                        confidence: str = "avg_confidence") -> DataFrame:
    """Summary grouped by the stored (string) keys, in the computed names.

    Columns: state, Year, MonthYear, Actor1Type1Code, events_count (long),
    GoldsteinScale_norm_sum, confidence_sum. Repeated event rows add to the sums again
    but count once.
    """
    return joined.groupBy(*FEED_KEYS).agg(
        _count_expr(exact, rsd).cast("long").alias("events_count"),
        F.sum("GoldsteinScale_norm").alias("GoldsteinScale_norm_sum"),
        F.sum(confidence).alias("confidence_sum"),
    )


def summarise(joined: DataFrame, exact: bool = True, rsd: float = 0.05,
              confidence: str = "avg_confidence") -> DataFrame:
    """Summary in served names and types, one row per (state, year, monthyear, actor1type1code).

    Columns: state, year int, monthyear date, actor1type1code, event_counts int,
    goldsteinscale_norm_sum, confidence_sum.
    """
    keyed = joined.select(
        "state",
        F.col("Year").try_cast("int").alias("year"),
        month_start("MonthYear").alias("monthyear"),
        F.col("Actor1Type1Code").alias("actor1type1code"),
        "GLOBALEVENTID", "GoldsteinScale_norm", F.col(confidence).alias("_confidence"),
    )
    return keyed.groupBy(*SERVED_KEYS).agg(
        _count_expr(exact, rsd).cast("int").alias("event_counts"),
        F.sum("GoldsteinScale_norm").alias("goldsteinscale_norm_sum"),
        F.sum("_confidence").alias("confidence_sum"),
    )


def to_served_form(summary: DataFrame) -> DataFrame:
    """Served column order and types of a summary in computed names (events_count etc.)."""
    return summary.select(
        F.col("events_count").cast("int").alias("event_counts"),
        "state",
        month_start("MonthYear").alias("monthyear"),
        F.col("Year").try_cast("int").alias("year"),
        F.col("Actor1Type1Code").alias("actor1type1code"),
        F.col("GoldsteinScale_norm_sum").alias("goldsteinscale_norm_sum"),
        "confidence_sum",
    )


def first_groups(summary: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` summary groups in key order (ascending, NULLs first): a checkable preview."""
    return summary.orderBy(*[F.col(k).asc_nulls_first() for k in SERVED_KEYS]).limit(n)
