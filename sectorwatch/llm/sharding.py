"""A reproducible shuffle of a corpus into shards, computable for any row on its own.

Rows are numbered in the order of their content, over the whole table. A keyed Feistel
network permutes the numbers; a number that leaves the range is permuted again until it is
back (cycle walking), which keeps the permutation one to one for any row count. The
permuted number gives shard and slot, so the place of a row, or the row of a place, follows from its
number, the row count and the key without reading the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorwatch.llm.hashing import mix
from sectorwatch.llm.tables import stored, unused_name

ROUNDS = 4


def _network(numbers: np.ndarray, bits: int, key: int, rounds) -> np.ndarray:
    half, mask = np.uint64(bits), np.uint64((1 << bits) - 1)
    left, right = numbers >> half, numbers & mask
    for r in rounds:
        salt = mix(np.array([(key * ROUNDS + r + 1) % (1 << 64)], np.uint64))
        left, right = right, left ^ (mix(right + salt) & mask)
    return (right << half) | left


def permute(numbers: np.ndarray, total: int, key: int, back: bool = False) -> np.ndarray:
    """The keyed permutation of 0 to total - 1, or its inverse."""
    bits = max(1, ((total - 1).bit_length() + 1) // 2)
    rounds = range(ROUNDS)[::-1] if back else range(ROUNDS)
    out = _network(np.asarray(numbers, np.uint64), bits, key, rounds)
    while (outside := out >= total).any():
        out[outside] = _network(out[outside], bits, key, rounds)
    return out.astype(np.int64)


def place_of(number: int, total: int, shards: int, key: int) -> tuple[int, int]:
    """(shard, slot) of a row number."""
    return divmod(int(permute(np.array([number]), total, key)[0]), shards)[::-1]


def row_at(shard: int, slot: int, total: int, shards: int, key: int) -> int:
    """The row number at a place."""
    return int(permute(np.array([slot * shards + shard]), total, key, back=True)[0])


def numbered(rows: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
    """rows with row_number, gapless from 0 in the given order, and the row count.

    Sorts by ranges, counts each range and adds the counts of the ranges before it.
    """
    part = unused_name(rows, "sorted_range")
    ranges = stored(rows.sort(*order).withColumn(part, F.spark_partition_id())
                    .withColumn("row_number", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)), "sorted-rows")
    before, first = 0, []
    for number, n in ranges.groupBy(part).count().sort(part).collect():
        first.append((number, before))
        before += n
    if not first:
        return ranges.drop(part), 0
    start = unused_name(rows, "first_number")
    starts = rows.sparkSession.createDataFrame(first, f"{part} int, {start} long")
    return (ranges.join(F.broadcast(starts), part)
            .withColumn("row_number", F.col("row_number") + F.col(start)).drop(part, start)), before


def shuffled_shards(rows: DataFrame, shards: int, order: list[str], key: int = 0) -> DataFrame:
    """rows with row_number, shard and slot; shard sizes differ by one at most, slots are gapless from 0.

    order names columns that tell rows apart, nulls first; rows equal in all of them are
    interchangeable. Existing columns row_number, shard and slot are replaced. An
    empty table stays empty.
    """
    rows, total = numbered(rows.drop("row_number", "shard", "slot"), order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot, shard = np.divmod(permute(batch["row_number"].to_numpy(), total, key), shards)
            yield pa.record_batch([*batch.columns, pa.array(shard, pa.int32()), pa.array(slot)], [*batch.schema.names, "shard", "slot"])

    return rows.mapInArrow(run, rows.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")}).schema)
