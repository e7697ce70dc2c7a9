"""Summary jobs over the stored event and mention tables.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorwatch.functions.columns import month_at_most, month_start, safe_ratio
from sectorwatch.operators import events as ev
from sectorwatch.operators import mentions as mn
from sectorwatch.operators import quality, summary, trends
from sectorwatch.sinks import served as served_sink
from sectorwatch.sources import tables
from sectorwatch.workspace import new_folder

# Month the monthly jobs use when none is given.
DEFAULT_MONTH = "2019-07"


def yyyymm(month: str) -> str:
    """'2019-07' or '201907' -> '201907'."""
    digits = month.replace("-", "")[:6]
    if len(digits) != 6 or not digits.isdigit():
        raise ValueError(f"month must be 'yyyy-MM' or 'yyyyMM', got {month!r}")
    return digits


def mentioned_qualified_events(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """Qualified event rows with the mean confidence over all of their mentions."""
    return summary.attach_confidence(ev.qualify_events(events), mn.mean_confidence(mentions))


def backfill(events: DataFrame, mentions: DataFrame, exact: bool = True) -> DataFrame:
    """All-history summary in served names and types."""
    return summary.summarise(mentioned_qualified_events(events, mentions), exact=exact)


def _joined(spark: SparkSession, root: str) -> DataFrame:
    return mentioned_qualified_events(tables.events(spark, root), tables.mentions(spark, root))


def qualified_events(spark: SparkSession, root: str) -> DataFrame:
    """US events of the tracked sectors that name a state, with the rescaled impact."""
    return ev.qualify_events(tables.events(spark, root))


def event_confidence(spark: SparkSession, root: str) -> DataFrame:
    """Mean mention confidence per event id over all of its mentions."""
    return mn.mean_confidence(tables.mentions(spark, root))


def event_confidence_month(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Mean mention confidence per event id over the mentions made in one month."""
    return mn.mean_confidence(mn.made_in_month(tables.mentions(spark, root), yyyymm(month)))


def join_event_confidence(spark: SparkSession, root: str) -> DataFrame:
    """Qualified event rows with their mean mention confidence; unmentioned events drop."""
    q = ev.qualify_events(tables.events(spark, root))
    c = mn.mean_confidence(tables.mentions(spark, root), "Avg_Confidence")
    return summary.attach_confidence(q, c, "Avg_Confidence")


def sector_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summary by the stored keys with an exact distinct event count."""
    return summary.summarise_feed_keys(_joined(spark, root), exact=True)


def sector_summary_approx(spark: SparkSession, root: str, rsd: float = 0.05) -> DataFrame:
    """Summary by the stored keys with a HyperLogLog++ estimate of the distinct event count."""
    return summary.summarise_feed_keys(_joined(spark, root), exact=False, rsd=rsd)


def backfill_summary(spark: SparkSession, root: str, served_store: str | None = None) -> DataFrame:
    """All-history summary by state, year, month and sector, published to the served table.

    The summary is computed once into a run folder (served names and types), appended
    from there to the served store, and returned as stored in the run folder.
    """
    staged = new_folder(spark, "backfill-summary")
    served_sink.served_form(backfill(tables.events(spark, root), tables.mentions(spark, root))) \
        .write.parquet(staged)
    result = spark.read.parquet(staged)
    served_sink.append_parquet(result, served_store or new_folder(spark, "served"))
    return result.select(*summary.SERVED_KEYS, "event_counts", "goldsteinscale_norm_sum", "confidence_sum")


def summary_preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first 20 backfill summary groups in key order."""
    return summary.first_groups(backfill(tables.events(spark, root), tables.mentions(spark, root)), n)


def trend_entry(spark: SparkSession, root: str, state: str = "CA", sector: str = "BUS") -> DataFrame:
    """One state's monthly share of impact and confidence held by one sector, over all history.

    The state filter is applied to the qualified events before the join, so only that
    state's events meet the per-event confidence.
    """
    joined = _joined(spark, root).where(F.col("state") == F.lit(state))
    per_sector = (joined.groupBy(month_start("MonthYear").alias("monthyear"),
                                 F.col("Actor1Type1Code").alias("actor1type1code"))
                        .agg(F.sum("GoldsteinScale_norm").alias("impact_sum"),
                             F.sum("avg_confidence").alias("confidence_sum")))
    totals = per_sector.groupBy("monthyear").agg(
        F.sum("impact_sum").alias("impact_total"),
        F.sum("confidence_sum").alias("confidence_total"),
        F.max(F.when(F.col("actor1type1code") == sector, F.lit(True))).alias("_has_sector"),
        F.sum(F.when(F.col("actor1type1code") == sector, F.col("impact_sum"))).alias("_impact"),
        F.sum(F.when(F.col("actor1type1code") == sector, F.col("confidence_sum"))).alias("_confidence"))
    return (totals.where(F.col("_has_sector"))
                  .select(F.col("monthyear").alias("time"),
                          safe_ratio(F.col("_impact") * 100, F.col("impact_total")).alias("impact"),
                          safe_ratio(F.col("_confidence") * 100, F.col("confidence_total")).alias("confidence"),
                          F.lit(state).alias("metric"))
                  .orderBy(F.col("time").asc_nulls_last()))


def national_sector_trend(spark: SparkSession, root: str) -> DataFrame:
    """Country-wide monthly totals and per-event means per sector."""
    return trends.national_trend(_joined(spark, root))


def sector_top3(spark: SparkSession, root: str) -> DataFrame:
    """The three sectors with most mentioned qualified events per state and month."""
    return trends.top_sectors(_joined(spark, root), 3)


def sector_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    """Change in mean impact per event from the previous calendar month, per state and sector."""
    return trends.month_over_month(_joined(spark, root))


def sector_trend_slope(spark: SparkSession, root: str) -> DataFrame:
    """Linear trend of monthly mean impact per event, per state and sector."""
    return trends.trend_slope(_joined(spark, root))


def rolling_three_month_impact(spark: SparkSession, root: str) -> DataFrame:
    """Three-calendar-month rolling mean impact per event for each state-sector series."""
    return trends.rolling_three_months(_joined(spark, root))


def approx_source_reach(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct sources covering each state's tracked events each month."""
    return quality.source_reach(tables.events(spark, root), tables.mentions(spark, root))


# ---- the monthly refresh's semantics, computed from the stored tables ----

def monthly_window(events: DataFrame, mentions: DataFrame, month: str) -> DataFrame:
    """Qualified rows dated in ``month`` and published by its end, joined to that month's mentions."""
    m = yyyymm(month)
    q = ev.qualify_events(ev.published_by(ev.events_dated_in(events, m), m))
    return summary.attach_confidence(q, mn.mean_confidence(mn.made_in_month(mentions, m)))


def monthly_summary(events: DataFrame, mentions: DataFrame, month: str) -> DataFrame:
    """One month's summary under monthly-refresh semantics, keyed to that month."""
    return summarise_month(monthly_window(events, mentions, month), yyyymm(month))


def summarise_month(joined: DataFrame, m: str) -> DataFrame:
    """Summary of one 'yyyyMM' month's qualified events with confidence, keyed to that month."""
    return (joined.groupBy("state", F.col("Actor1Type1Code").alias("actor1type1code"))
             .agg(F.count_distinct("GLOBALEVENTID").cast("int").alias("event_counts"),
                  F.sum("GoldsteinScale_norm").alias("goldsteinscale_norm_sum"),
                  F.sum("avg_confidence").alias("confidence_sum"))
             .select("state", F.lit(int(m[:4])).alias("year"),
                     F.to_date(F.lit(m), "yyyyMM").alias("monthyear"), "actor1type1code",
                     "event_counts", "goldsteinscale_norm_sum", "confidence_sum"))


def monthly_history(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """Monthly-refresh semantics applied to every event month at once.

    Each event row belongs to its event month M and counts only if published by the
    end of M; its confidence averages only the mentions made in M. The per-(event,
    month) means come from one aggregation, joined on (id, month): no loop over months.
    """
    e = (ev.qualify_events(events, extra_columns=("DATEADDED",))
           .withColumn("_m", F.substring("SQLDATE", 1, 6))
           .where(F.substring("DATEADDED", 1, 6) <= F.col("_m")))
    c = mn.mean_confidence_by_month(mentions).withColumnRenamed("mention_month", "_m")
    joined = e.join(c, ["GLOBALEVENTID", "_m"], "inner")
    keyed = joined.select("state", F.substring("_m", 1, 4).try_cast("int").alias("year"),
                          month_start("_m").alias("monthyear"),
                          F.col("Actor1Type1Code").alias("actor1type1code"),
                          "GLOBALEVENTID", "GoldsteinScale_norm", "avg_confidence")
    return keyed.groupBy(*summary.SERVED_KEYS).agg(
        F.count_distinct("GLOBALEVENTID").cast("int").alias("event_counts"),
        F.sum("GoldsteinScale_norm").alias("goldsteinscale_norm_sum"),
        F.sum("avg_confidence").alias("confidence_sum"))


def monthly_summary_history(spark: SparkSession, root: str) -> DataFrame:
    """The summary a monthly schedule would have produced, for every event month."""
    return monthly_history(tables.events(spark, root), tables.mentions(spark, root))


def backfill_monthly_gap(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Backfill against monthly-refresh summaries for one month, per state and sector."""
    m = yyyymm(month)
    in_month = F.col("MentionTimeDate").startswith(m)
    confidence = tables.mentions(spark, root).groupBy("GLOBALEVENTID").agg(
        F.avg("Confidence").alias("all_confidence"),
        F.avg(F.when(in_month, F.col("Confidence"))).alias("month_confidence"),
        F.coalesce(F.bool_or(in_month), F.lit(False)).alias("mentioned_in_month"))
    dated = ev.events_dated_in(tables.events(spark, root), m)
    rows = ev.qualify_events(dated, extra_columns=("DATEADDED",)).join(confidence, "GLOBALEVENTID")
    refreshed = F.col("mentioned_in_month") & F.coalesce(month_at_most("DATEADDED", m), F.lit(False))
    # One row per event first: then distinct events are plain counts.
    per_event = rows.groupBy("state", F.col("Actor1Type1Code").alias("actor1type1code"), "GLOBALEVENTID").agg(
        F.bool_or(refreshed).alias("refreshed"),
        F.sum("GoldsteinScale_norm").alias("backfill_impact"),
        F.sum(F.when(refreshed, F.col("GoldsteinScale_norm"))).alias("monthly_impact"),
        F.sum("all_confidence").alias("backfill_confidence"),
        F.sum(F.when(refreshed, F.col("month_confidence"))).alias("monthly_confidence"))
    sums = ("backfill_impact", "monthly_impact", "backfill_confidence", "monthly_confidence")
    return per_event.groupBy("state", "actor1type1code").agg(
        F.count(F.lit(1)).alias("backfill_counts"),
        F.nullif(F.count_if("refreshed"), F.lit(0)).alias("monthly_counts"),
        *[F.sum(c).alias(c) for c in sums])
