"""Small helpers that the corpus operators share: stored steps, identifier filters, array columns."""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorwatch.workspace import new_folder

FILTER_BITS = 1 << 24


def stored(df: DataFrame, label: str) -> DataFrame:
    """Writes df as a Parquet table in the session's shared folder and returns the table.

    Later steps then start from files that every executor can read, not from shuffle
    output that is lost with an executor.
    """
    folder = new_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def filter_slot(*keys) -> Column:
    """The place of a key in the bit table that slots_of returns."""
    return F.pmod(F.xxhash64(*keys), F.lit(FILTER_BITS))


def slots_of(slots: DataFrame) -> np.ndarray:
    """A bit table of FILTER_BITS places, those in the slots' only column set.

    The table takes 2 MB however many slots there are. It lets every listed key pass and
    some others too, so a join on the keys themselves has to follow.
    """
    slot = F.col(slots.columns[0])
    words = slots.groupBy(F.shiftright(slot, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, CAST({slots.columns[0]} & 63 AS INT))")).alias("bits")).toPandas()
    table = np.zeros(FILTER_BITS >> 6, np.uint64)
    table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return table


def is_set(table: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Whether each slot is set in a table from slots_of."""
    return (table[slots >> 6] >> (slots & 63).astype(np.uint64)) & np.uint64(1) == 1


def sent(spark: SparkSession, value):
    """Broadcasts an object of this package's classes; tasks get it back with received."""
    return spark.sparkContext.broadcast(cloudpickle.dumps(value))


def received(broadcast):
    """The object that sent has broadcast. Its class travels along, so workers need not import it."""
    return pickle.loads(broadcast.value)


def long_column(values: np.ndarray) -> pa.Array:
    """Unsigned 64-bit hashes as Spark longs (the same bits)."""
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def unused_name(df: DataFrame, name: str) -> str:
    """name, with underscores before it as long as df has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def tables_of(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """One stored table of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")
