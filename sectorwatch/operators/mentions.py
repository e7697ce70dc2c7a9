"""Per-event mention confidence.

Mentions are reduced to one row per event before any join. The reduction is a
hash aggregate with a map-side partial step, so an event holding a large share of
all mentions collapses to one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mean_confidence(mentions: DataFrame, name: str = "avg_confidence") -> DataFrame:
    """Mean non-NULL Confidence per GLOBALEVENTID over all of its mention rows.

    Repeated rows count each time; NULL when every Confidence of the event is NULL.
    Ids without an event row are kept.
    """
    return mentions.groupBy("GLOBALEVENTID").agg(F.avg("Confidence").alias(name))


def made_in_month(mentions: DataFrame, yyyymm: str) -> DataFrame:
    """Mention rows whose MentionTimeDate starts with 'yyyyMM'; NULL times drop."""
    return mentions.where(F.col("MentionTimeDate").startswith(yyyymm))


def mean_confidence_by_month(mentions: DataFrame, name: str = "avg_confidence") -> DataFrame:
    """Mean Confidence per (GLOBALEVENTID, mention month) for mentions with a time."""
    month = F.substring("MentionTimeDate", 1, 6)
    return (mentions.where(F.col("MentionTimeDate").isNotNull())
                    .groupBy("GLOBALEVENTID", month.alias("mention_month"))
                    .agg(F.avg("Confidence").alias(name)))
