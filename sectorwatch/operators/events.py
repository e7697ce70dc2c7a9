"""Qualification of news events for the sector trend summary.

An event qualifies when its first actor is located in the tracked country, names an
actor (not NULL and not the literal text 'null'), belongs to a tracked sector, and
its first-level admin code names a state. Matches are exact: case and spaces count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorwatch.functions.columns import (
    SCORE_MAX,
    SCORE_MIN,
    TRACKED_COUNTRY,
    TRACKED_SECTORS,
    derive_state,
    month_at_most,
    normalize_score,
)

# Feed columns the qualified view carries, in order.
QUALIFIED_FEED_COLUMNS = (
    "GLOBALEVENTID", "SQLDATE", "MonthYear", "Year", "Actor1Code", "Actor1Type1Code",
    "Actor1Geo_CountryCode", "Actor1Geo_ADM1Code",
)


def qualified_condition(country: str = TRACKED_COUNTRY, sectors=TRACKED_SECTORS) -> Column:
    """Row filter for qualified events; NULL fields never pass."""
    return (
        (F.col("Actor1Geo_CountryCode") == F.lit(country))
        & (F.col("Actor1Code") != F.lit("null"))
        & F.col("Actor1Type1Code").isin(*sectors)
        & (derive_state("Actor1Geo_ADM1Code") != F.lit(""))
    )


def qualify_events(
    events: DataFrame,
    country: str = TRACKED_COUNTRY,
    sectors=TRACKED_SECTORS,
    score_min: float = SCORE_MIN,
    score_max: float = SCORE_MAX,
    extra_columns=(),
) -> DataFrame:
    """Qualified event rows with ``state`` and the 0-100 ``GoldsteinScale_norm``.

    Repeated deliveries stay as separate rows. ``extra_columns`` are carried after
    the standard ones (for example ``DATEADDED`` for the monthly jobs).
    """
    return events.where(qualified_condition(country, sectors)).select(
        *QUALIFIED_FEED_COLUMNS,
        derive_state("Actor1Geo_ADM1Code").alias("state"),
        "GoldsteinScale",
        normalize_score("GoldsteinScale", score_min, score_max).alias("GoldsteinScale_norm"),
        *extra_columns,
    )


def events_dated_in(events: DataFrame, yyyymm: str) -> DataFrame:
    """Event rows whose event date falls in one 'yyyyMM' month."""
    return events.where(F.col("SQLDATE").startswith(yyyymm))


def published_by(events: DataFrame, yyyymm: str) -> DataFrame:
    """Event rows published (DATEADDED) in or before one 'yyyyMM' month."""
    return events.where(month_at_most("DATEADDED", yyyymm))


def invalid_scores(events: DataFrame, score_min: float = SCORE_MIN, score_max: float = SCORE_MAX) -> DataFrame:
    """Event rows whose score is missing or outside the scale, which the rescaling would carry."""
    g = F.col("GoldsteinScale")
    reason = (F.when(g.isNull(), F.lit("missing"))
               .when(F.isnan(g) | (g < score_min) | (g > score_max), F.lit("out_of_range")))
    return (events.select("GLOBALEVENTID", "DATEADDED", "GoldsteinScale", reason.alias("reason"))
                  .where(F.col("reason").isNotNull()))
