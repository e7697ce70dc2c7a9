"""The served trend table: where the summary is published for the dashboard.

Two stores are supported. A Parquet store partitioned by ``monthyear`` (the
default, and the only one that can replace a month atomically per partition), and
any JDBC database table through Spark's JDBC writer, which can only append or
replace the whole table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorwatch.schemas import SERVED_COLUMNS, SERVED_SCHEMA
from sectorwatch.workspace import new_folder


def served_form(summary: DataFrame) -> DataFrame:
    """A served-named summary cast to the served types and column order."""
    return summary.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SERVED_SCHEMA.fields])


def append_parquet(summary: DataFrame, store: str) -> None:
    """Append summary rows to a Parquet served store partitioned by month."""
    served_form(summary).write.mode("append").partitionBy("monthyear").parquet(store)


def read_parquet(spark: SparkSession, store: str) -> DataFrame:
    """The Parquet served store in served column order."""
    return spark.read.schema(SERVED_SCHEMA).parquet(store).select(*SERVED_COLUMNS)


def replace_month(spark: SparkSession, rows: DataFrame, store: str, month_first_day: str) -> None:
    """Replace one month of a Parquet served store with ``rows``; other months stay as they are.

    The month's new rows are computed once into a run folder before the store is
    touched. Non-empty rows then replace the month through a dynamic partition
    overwrite, which Spark stages and swaps in at commit. An empty month is removed
    through a static-partition INSERT OVERWRITE. Running it again with the same rows
    leaves the store unchanged.
    """
    first = F.lit(month_first_day).cast("date")
    staged = new_folder(spark, "served-month")
    served_form(rows).where(F.col("monthyear") == first).write.parquet(staged)
    new_rows = spark.read.schema(SERVED_SCHEMA).parquet(staged)
    if not new_rows.isEmpty():
        (new_rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("monthyear").parquet(store))
        return
    table = f"served_{uuid.uuid4().hex[:12]}"
    view = f"{table}_rows"
    cols = [c for c in SERVED_COLUMNS if c != "monthyear"]
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SERVED_SCHEMA.fields)
    new_rows.createOrReplaceTempView(view)
    spark.sql(f"CREATE TABLE {table} ({ddl}) USING parquet PARTITIONED BY (monthyear) "
              f"LOCATION '{store}'")
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (monthyear = DATE'{month_first_day}') "
                  f"SELECT {', '.join(cols)} FROM {view}")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.dropTempView(view)


def append_jdbc(summary: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append summary rows to a database table in served names and types.

    String columns are declared VARCHAR so that databases without a TEXT type accept
    the table when Spark creates it. Spark's JDBC writer can only append or overwrite a
    whole table; month replacement goes through the Parquet store.
    """
    props = dict(properties or {})
    props.setdefault("createTableColumnTypes", "state VARCHAR(4), actor1type1code VARCHAR(3)")
    # The summary is small; a few connections write it without flooding the database.
    props.setdefault("numPartitions", "4")
    served_form(summary).write.jdbc(url, table, mode="append", properties=props)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """The served table from a database; filters on it are pushed down to the database."""
    return spark.read.jdbc(url, table, properties=dict(properties or {}))
