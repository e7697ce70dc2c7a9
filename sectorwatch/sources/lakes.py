"""Readers for the Parquet lakes, with month selection on partition columns.

Month filters are written on the partition columns (derived from the same text the
row filter tests), so the scan lists and reads only that month's folders
(``PartitionFilters`` in the plan); the exact text test is kept on top.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sectorwatch.schemas import EVENT_SCHEMA, MENTION_SCHEMA


def read_lake(spark: SparkSession, lake: str) -> DataFrame:
    """A lake with its partition columns discovered from the folder names."""
    return spark.read.parquet(lake)


def _month_folder(spark: SparkSession, lake: str, year_col: str, month_col: str, yyyymm: str,
                  empty_schema: T.StructType) -> DataFrame:
    """Only one month's subfolder of a lake, with the partition columns kept.

    Reading the subfolder (with ``basePath`` at the lake root) lists just that month's
    folders, where reading the root lists every folder of the lake before pruning. A
    month without a folder has no rows.
    """
    path = f"{lake.rstrip('/')}/{year_col}={yyyymm[:4]}/{month_col}={yyyymm[4:6]}"
    try:
        return spark.read.option("basePath", lake).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], empty_schema)


def event_lake_month(spark: SparkSession, lake: str, yyyymm: str) -> DataFrame:
    """One event month of a landed event lake (event_year/event_month/... folders)."""
    empty = T.StructType(EVENT_SCHEMA.fields + [T.StructField(c, T.IntegerType()) for c in
                                                ("event_year", "event_month", "event_day", "batch_month")])
    return _month_folder(spark, lake, "event_year", "event_month", yyyymm, empty)


def mention_lake_month(spark: SparkSession, lake: str, yyyymm: str) -> DataFrame:
    """One mention month of a mention lake (Year/Month/... folders)."""
    empty = T.StructType(MENTION_SCHEMA.fields + [T.StructField(c, T.IntegerType()) for c in
                                                  ("Year", "Month", "Day", "Hour", "Minute")])
    return _month_folder(spark, lake, "Year", "Month", yyyymm, empty)


def _year_month(yyyymm: str):
    return int(yyyymm[:4]), int(yyyymm[4:6])


def _part(name: str):
    """A partition column as an int, whether its folder values were read as numbers or text."""
    return F.col(name).try_cast("int")


def events_of_month(lake: DataFrame, yyyymm: str, published_by: bool = False) -> DataFrame:
    """Rows of a landed event lake (event_year/event_month/event_day from SQLDATE) dated in one month.

    With ``published_by`` only batches up to that month are read, so rows published
    later (late arrivals of a later batch) stay out.
    """
    year, month = _year_month(yyyymm)
    rows = lake.where((_part("event_year") == year) & (_part("event_month") == month))
    if published_by:
        rows = rows.where(_part("batch_month") <= int(yyyymm))
    return rows.where(F.col("SQLDATE").startswith(yyyymm))


def mentions_of_month(lake: DataFrame, yyyymm: str) -> DataFrame:
    """Rows of a mention lake (partitioned by mention time) made in one month."""
    year, month = _year_month(yyyymm)
    return (lake.where((_part("Year") == year) & (_part("Month") == month))
                .where(F.col("MentionTimeDate").startswith(yyyymm)))
