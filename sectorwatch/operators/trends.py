"""Dashboard series and trend analytics over the summary.

The served table holds sums and counts per (state, month, sector); ratios are
computed on read. State codes in the served table may carry trailing blanks, so
they are compared without them. Totals per state and month are aggregates joined
back, so no task holds a whole state-month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorwatch.functions.columns import month_number, month_start, safe_ratio, strip_trailing_spaces

SERVED = ("event_counts", "state", "monthyear", "year", "actor1type1code",
          "goldsteinscale_norm_sum", "confidence_sum")


def with_clean_state(served: DataFrame) -> DataFrame:
    return served.withColumn("state", strip_trailing_spaces("state"))


def select_state_sector(served: DataFrame, state: str, sector: str) -> DataFrame:
    """Served rows of one state (ignoring trailing blanks, case kept) and one sector; columns unchanged."""
    return served.where((strip_trailing_spaces("state") == F.lit(state))
                        & (F.col("actor1type1code") == F.lit(sector)))


def select_time_range(served: DataFrame, start, end, column: str = "monthyear") -> DataFrame:
    """Rows whose month lies in [start, end], both inclusive; None leaves a side open. NULL months drop if a side is given."""
    if start is not None:
        served = served.where(F.col(column) >= F.lit(start).cast("date"))
    if end is not None:
        served = served.where(F.col(column) <= F.lit(end).cast("date"))
    return served


def state_month_totals(served: DataFrame) -> DataFrame:
    """Impact and confidence totals across all sectors per (state, monthyear)."""
    return (with_clean_state(served)
            .groupBy("state", "monthyear")
            .agg(F.sum("goldsteinscale_norm_sum").alias("impact_total"),
                 F.sum("confidence_sum").alias("confidence_total")))


def attach_state_totals(served: DataFrame) -> DataFrame:
    """Each served row beside its state's all-sector totals for the same month.

    The totals are an aggregate (combined map-side, so a state-month stored many times
    over never lands whole in one task) joined back on (state, monthyear), NULL
    matching NULL.
    """
    rows = with_clean_state(served)
    totals = rows.groupBy("state", "monthyear").agg(
        F.sum("goldsteinscale_norm_sum").alias("state_impact_total"),
        F.sum("confidence_sum").alias("state_confidence_total"))
    t = totals.select(F.col("state").alias("_s"), F.col("monthyear").alias("_m"),
                      "state_impact_total", "state_confidence_total")
    on = [rows["state"].eqNullSafe(t["_s"]), rows["monthyear"].eqNullSafe(t["_m"])]
    return rows.join(t, on, "inner").select(*SERVED, "state_impact_total", "state_confidence_total")


def sector_shares(served: DataFrame) -> DataFrame:
    """Each row's percentage of its state's monthly impact and confidence, all states and sectors."""
    t = attach_state_totals(served)
    return t.select(
        "state", "monthyear", "actor1type1code",
        safe_ratio(F.col("goldsteinscale_norm_sum") * 100, F.col("state_impact_total")).alias("impact"),
        safe_ratio(F.col("confidence_sum") * 100, F.col("state_confidence_total")).alias("confidence"),
    )


def share_series(served: DataFrame, state: str, sector: str, start=None, end=None) -> DataFrame:
    """Monthly share series of one sector in one state: (time, impact, confidence, metric).

    Totals cover every sector, so the sector is picked after the window; the state
    filter sits on the window's partition key and is applied before it.
    """
    rows = with_clean_state(served).where(F.col("state") == F.lit(state))
    rows = select_time_range(rows, start, end)
    shares = sector_shares(rows).where(F.col("actor1type1code") == F.lit(sector))
    return (shares.select(F.col("monthyear").alias("time"), "impact", "confidence",
                          F.lit(state).alias("metric"))
                  .orderBy(F.col("time").asc_nulls_last()))


# The dashboard's share panel as SQL text with named parameters (:state, and :start, :end
# where NULL leaves that side open); the served DataFrame is bound as {served}.
SHARE_PANEL_SQL = """
SELECT monthyear AS time,
       try_divide(goldsteinscale_norm_sum * 100,
                  nullif(sum(goldsteinscale_norm_sum) OVER (PARTITION BY monthyear), 0)) AS impact,
       try_divide(confidence_sum * 100,
                  nullif(sum(confidence_sum) OVER (PARTITION BY monthyear), 0)) AS confidence,
       :state AS metric,
       actor1type1code
FROM {served}
WHERE rtrim(state) = :state
  AND (:start IS NULL OR monthyear >= :start) AND (:end IS NULL OR monthyear <= :end)
"""


def share_series_sql(spark, served: DataFrame, state: str, sector: str,
                     start: str | None = None, end: str | None = None) -> DataFrame:
    """The share series as a parameterised SQL query over the served rows.

    Values are bound as parameters, never pasted into the text; the sector is picked
    after the window so the totals cover every sector.
    """
    bounds = {"start": None if start is None else dt.date.fromisoformat(str(start)),
              "end": None if end is None else dt.date.fromisoformat(str(end))}
    shares = spark.sql(SHARE_PANEL_SQL, args={"state": state, **bounds}, served=served)
    return (shares.where(F.col("actor1type1code") == F.lit(sector)).drop("actor1type1code")
                  .orderBy(F.col("time").asc_nulls_last()))


# The dashboard's average panel as SQL text with the same parameters, plus :sector.
AVERAGE_PANEL_SQL = """
SELECT monthyear AS time,
       try_divide(goldsteinscale_norm_sum, nullif(event_counts, 0)) AS impact,
       try_divide(confidence_sum, nullif(event_counts, 0)) AS confidence,
       :state AS metric
FROM {served}
WHERE rtrim(state) = :state AND actor1type1code = :sector
  AND (:start IS NULL OR monthyear >= :start) AND (:end IS NULL OR monthyear <= :end)
ORDER BY time ASC NULLS LAST
"""


def average_series_sql(spark, served: DataFrame, state: str, sector: str,
                       start: str | None = None, end: str | None = None) -> DataFrame:
    """The average series as a parameterised SQL query over the served rows."""
    bounds = {"start": None if start is None else dt.date.fromisoformat(str(start)),
              "end": None if end is None else dt.date.fromisoformat(str(end))}
    return spark.sql(AVERAGE_PANEL_SQL, args={"state": state, "sector": sector, **bounds}, served=served)


def average_series(served: DataFrame, state: str, sector: str, start=None, end=None) -> DataFrame:
    """Monthly mean impact and confidence per event of one sector in one state."""
    rows = select_time_range(select_state_sector(served, state, sector), start, end)
    return (rows.select(
                F.col("monthyear").alias("time"),
                safe_ratio(F.col("goldsteinscale_norm_sum"), F.col("event_counts")).alias("impact"),
                safe_ratio(F.col("confidence_sum"), F.col("event_counts")).alias("confidence"),
                F.lit(state).alias("metric"))
            .orderBy(F.col("time").asc_nulls_last()))


def yearly_totals(served: DataFrame) -> DataFrame:
    """Per (state, year, sector): summed counts and sums with per-event means."""
    g = (with_clean_state(served)
         .groupBy("state", "year", "actor1type1code")
         .agg(F.sum("event_counts").cast("long").alias("event_counts"),
              F.sum("goldsteinscale_norm_sum").alias("impact_sum"),
              F.sum("confidence_sum").alias("confidence_sum")))
    return g.select("*",
                    safe_ratio(F.col("impact_sum"), F.col("event_counts")).alias("mean_impact"),
                    safe_ratio(F.col("confidence_sum"), F.col("event_counts")).alias("mean_confidence"))


def duplicate_groups(served: DataFrame) -> DataFrame:
    """Served (state, monthyear, sector) groups stored more than once, with distinct versions."""
    versions = served.groupBy(*SERVED).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy(strip_trailing_spaces("state").alias("state"), "monthyear", "actor1type1code")
                    .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions"))
                    .where(F.col("copies") > 1))


# ---- analytics over mentioned qualified events (the joined rows) ----

def monthly_sector_means(joined: DataFrame) -> DataFrame:
    """Per (state, actor1type1code, monthyear): distinct events, impact sum and mean impact."""
    g = (joined.groupBy("state", F.col("Actor1Type1Code").alias("actor1type1code"),
                        month_start("MonthYear").alias("monthyear"))
               .agg(F.count_distinct("GLOBALEVENTID").alias("event_counts"),
                    F.sum("GoldsteinScale_norm").alias("impact_sum")))
    return g.withColumn("mean_impact", safe_ratio(F.col("impact_sum"), F.col("event_counts")))


def _month_index(date_col: str = "monthyear"):
    return F.year(date_col) * 12 + F.month(date_col)


def month_over_month(joined: DataFrame) -> DataFrame:
    """Change in mean impact per event from the previous calendar month, per state and sector."""
    m = monthly_sector_means(joined).withColumn("_idx", _month_index())
    w = Window.partitionBy("state", "actor1type1code").orderBy(F.col("_idx").asc_nulls_first())
    prev_idx = F.lag("_idx").over(w)
    prev_mean = F.when(prev_idx == F.col("_idx") - 1, F.lag("mean_impact").over(w))
    with_prev = m.withColumn("previous_mean_impact", F.when(F.col("_idx").isNotNull(), prev_mean))
    return with_prev.select("state", "actor1type1code", "monthyear", "mean_impact", "previous_mean_impact",
                            (F.col("mean_impact") - F.col("previous_mean_impact")).alias("change"))


def rolling_three_months(joined: DataFrame) -> DataFrame:
    """Three-calendar-month rolling mean impact per event for each state-sector series."""
    m = monthly_sector_means(joined).withColumn("_idx", _month_index())
    w = (Window.partitionBy("state", "actor1type1code").orderBy("_idx").rangeBetween(-2, 0))
    out = m.select("state", "actor1type1code", "monthyear",
                   F.sum("event_counts").over(w).cast("long").alias("window_events"),
                   F.sum("impact_sum").over(w).alias("window_impact"))
    return out.withColumn("rolling_mean", safe_ratio(F.col("window_impact"), F.col("window_events")))


def trend_slope(joined: DataFrame) -> DataFrame:
    """Least-squares slope of monthly mean impact per event on the month index, per state and sector.

    Months without a mean count neither as months nor for the slope; a pair with no other month stays, with 0 months.
    """
    means = (joined.groupBy("state", F.col("Actor1Type1Code").alias("actor1type1code"),
                            month_number("MonthYear").alias("x"))
                   .agg(F.count_distinct("GLOBALEVENTID").alias("_n"),
                        F.sum("GoldsteinScale_norm").alias("_s"))
                   .withColumn("y", safe_ratio(F.col("_s"), F.col("_n")))
                   .withColumn("x", F.when(F.col("y").isNotNull(), F.col("x"))))
    return (means.groupBy("state", "actor1type1code")
                 .agg(F.count("x").alias("months"),
                      F.count_distinct("x").alias("_xs"),
                      F.regr_slope("y", "x").alias("_slope"))
                 .select("state", "actor1type1code", "months",
                         F.when(F.col("_xs") >= 2, F.col("_slope")).alias("slope")))


def top_sectors(joined: DataFrame, k: int = 3) -> DataFrame:
    """The k sectors with most mentioned qualified events in each state and month."""
    counts = (joined.groupBy("state", month_start("MonthYear").alias("monthyear"),
                             F.col("Actor1Type1Code").alias("actor1type1code"))
                    .agg(F.count_distinct("GLOBALEVENTID").alias("event_counts")))
    w = Window.partitionBy("state", "monthyear").orderBy(F.col("event_counts").desc(),
                                                         F.col("actor1type1code").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("state", "monthyear", "rank", "actor1type1code",
                                                   "event_counts")


def national_trend(joined: DataFrame, confidence: str = "avg_confidence") -> DataFrame:
    """Country-wide totals and per-event means per (monthyear, sector)."""
    g = (joined.groupBy(month_start("MonthYear").alias("monthyear"),
                        F.col("Actor1Type1Code").alias("actor1type1code"))
               .agg(F.count_distinct("GLOBALEVENTID").cast("long").alias("event_counts"),
                    F.sum("GoldsteinScale_norm").alias("impact_sum"),
                    F.sum(confidence).alias("confidence_sum")))
    return g.select("*",
                    safe_ratio(F.col("impact_sum"), F.col("event_counts")).alias("mean_impact"),
                    safe_ratio(F.col("confidence_sum"), F.col("event_counts")).alias("mean_confidence"))


def drift_against(served: DataFrame, fresh: DataFrame) -> DataFrame:
    """Served sums beside freshly computed ones per (state, monthyear, sector).

    Served rows are totalled per group first (repeated appends included, trailing
    blanks of the state ignored); a group missing on one side has NULLs there.
    """
    keys = ["state", "monthyear", "actor1type1code"]

    def totals(df: DataFrame, prefix: str) -> DataFrame:
        return (with_clean_state(df).groupBy(*keys)
                .agg(F.sum("event_counts").cast("long").alias(f"{prefix}_counts"),
                     F.sum("goldsteinscale_norm_sum").alias(f"{prefix}_impact"),
                     F.sum("confidence_sum").alias(f"{prefix}_confidence")))

    a, b = totals(served, "served"), totals(fresh, "fresh")
    b = b.select(*[F.col(k).alias(f"_{k}") for k in keys], "fresh_counts", "fresh_impact", "fresh_confidence")
    on = [a[k].eqNullSafe(b[f"_{k}"]) for k in keys]
    j = a.join(b, on, "full_outer")
    return j.select(*[F.coalesce(F.col(k), F.col(f"_{k}")).alias(k) for k in keys],
                    "served_counts", "fresh_counts", "served_impact", "fresh_impact",
                    "served_confidence", "fresh_confidence",
                    (F.col("fresh_impact") - F.col("served_impact")).alias("impact_change"))
