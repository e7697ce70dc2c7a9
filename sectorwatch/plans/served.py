"""Jobs over the served trend table: dashboard panels, totals and table upkeep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sectorwatch.operators import trends
from sectorwatch.plans.summaries import backfill
from sectorwatch.sources import tables

# Dashboard defaults: the panel's state and sector, and a chart range of one year.
DEFAULT_STATE = "CA"
DEFAULT_SECTOR = "BUS"
DEFAULT_RANGE = ("2018-01-01", "2018-12-01")


def filter_state_sector(spark: SparkSession, root: str, state: str = DEFAULT_STATE,
                        sector: str = DEFAULT_SECTOR) -> DataFrame:
    """Served rows of one state and one sector, as a dashboard panel reads them."""
    return trends.select_state_sector(tables.served_trends(spark, root), state, sector)


def filter_time_range(spark: SparkSession, root: str, start: str = DEFAULT_RANGE[0],
                      end: str = DEFAULT_RANGE[1]) -> DataFrame:
    """Served rows whose month lies inside a chart's time range."""
    return trends.select_time_range(tables.served_trends(spark, root), start, end)


def attach_state_total(spark: SparkSession, root: str) -> DataFrame:
    """Each served row beside its state's all-sector totals for the same month."""
    return trends.attach_state_totals(tables.served_trends(spark, root))


def state_month_totals(spark: SparkSession, root: str) -> DataFrame:
    """All-sector impact and confidence totals per state and month."""
    return trends.state_month_totals(tables.served_trends(spark, root))


def sector_share_series(spark: SparkSession, root: str, state: str = DEFAULT_STATE,
                        sector: str = DEFAULT_SECTOR, start: str | None = None,
                        end: str | None = None) -> DataFrame:
    """One sector's monthly share of its state's impact and confidence."""
    return trends.share_series(tables.served_trends(spark, root), state, sector, start, end)


def sector_average_series(spark: SparkSession, root: str, state: str = DEFAULT_STATE,
                          sector: str = DEFAULT_SECTOR, start: str | None = None,
                          end: str | None = None) -> DataFrame:
    """One sector's monthly mean impact and confidence per event in one state."""
    return trends.average_series(tables.served_trends(spark, root), state, sector, start, end)


def sector_share_all(spark: SparkSession, root: str) -> DataFrame:
    """Every served row's share of its state's monthly impact and confidence."""
    return trends.sector_shares(tables.served_trends(spark, root))


def state_sector_yearly(spark: SparkSession, root: str) -> DataFrame:
    """Yearly totals and per-event means per state and sector."""
    return trends.yearly_totals(tables.served_trends(spark, root))


def served_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Served groups stored more than once by repeated appends."""
    return trends.duplicate_groups(tables.served_trends(spark, root))


def served_backfill_drift(spark: SparkSession, root: str) -> DataFrame:
    """The served table against a fresh backfill, per state, month and sector."""
    fresh = backfill(tables.events(spark, root), tables.mentions(spark, root))
    return trends.drift_against(tables.served_trends(spark, root), fresh)
