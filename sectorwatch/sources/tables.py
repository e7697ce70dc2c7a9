"""Readers for the stored tables the jobs start from.

Tables are Parquet, one folder or file per table under a root path the caller
gives. Reading through ``spark.read.parquet`` keeps column pruning and filter
pushdown available to every job downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EVENTS = "news_events"
MENTIONS = "news_mentions"
FEED_LINES = "feed_lines"
FEED_MANIFEST = "feed_manifest"
FEED_ARCHIVES = "feed_archives"
SERVED_TRENDS = "served_trends"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, EVENTS)


def mentions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, MENTIONS)


def feed_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FEED_LINES)


def feed_manifest(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FEED_MANIFEST)


def feed_archives(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FEED_ARCHIVES)


def served_trends(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SERVED_TRENDS)
