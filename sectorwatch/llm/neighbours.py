"""Nearest vectors by cosine, from one-bit codes with error bounds.

Unit vectors, taken from the mean of all vectors, are turned by a random rotation and kept as the signs
of their coordinates, 64 to a word, with two correction numbers: the distance from the mean and how well the
signs fit the vector. Packed bits then estimate each inner product with a known error. A
candidate is compared exactly, on the original vector, unless its estimate plus
the error lies below the worst of the query's best so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sectorwatch.llm.tables import stored

QUERY_BYTES = 16 << 20
TILE_PAIRS = 1 << 21
ERROR_FACTOR = 4.0
PLANES = 4  # bits of each query coordinate


def rotation(size: int, seed: int = 0) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def packed_signs(x: np.ndarray) -> np.ndarray:
    """The signs of each row's coordinates as 64-bit words; rows are padded with zero bits."""
    bits = np.packbits(x > 0, axis=1)
    return np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8))).view(np.uint64)


class Codes:
    """One-bit codes of unit vectors about a centre."""

    def __init__(self, units: np.ndarray, centre: np.ndarray, turn: np.ndarray) -> None:
        rest = units - centre
        self.length = np.sqrt((rest ** 2).sum(1))
        turned = rest @ turn / np.maximum(self.length, 1e-30)[:, None]
        self.bits = packed_signs(turned)
        self.fit = np.maximum(np.abs(turned).sum(1) / np.sqrt(units.shape[1]), 1e-6)
        self.at_centre = units @ centre


class Query:
    """Queries cut to a few bits per coordinate, so that inner products with codes are bit counts."""

    def __init__(self, units: np.ndarray, centre: np.ndarray, turn: np.ndarray) -> None:
        rest = units - centre
        turned = rest @ turn
        self.size, self.length = units.shape[1], np.sqrt((rest ** 2).sum(1))
        self.low = turned.min(1)
        self.step = np.maximum(turned.max(1) - self.low, 1e-30) / ((1 << PLANES) - 1)
        levels = np.rint((turned - self.low[:, None]) / self.step[:, None]).astype(np.int64)
        self.planes = [packed_signs(levels >> b & 1) for b in range(PLANES)]
        self.total = self.low * self.size + self.step * levels.sum(1)
        self.at_centre, self.centre_square = units @ centre, float(centre @ centre)

    def estimates(self, codes: Codes) -> tuple[np.ndarray, np.ndarray]:
        """(estimated cosine, error bound) of each query with each code."""
        ones = np.bitwise_count(codes.bits).sum(1)
        counts = sum((1 << b) * np.bitwise_count(plane[:, None] & codes.bits[None]).sum(2, dtype=np.int32) for b, plane in enumerate(self.planes))
        signed = (2 * (self.low[:, None] * ones + self.step[:, None] * counts) - self.total[:, None]) / np.sqrt(self.size)
        about_centre = signed * (codes.length / codes.fit)
        spread = np.sqrt(np.maximum(1 - codes.fit ** 2, 0)) / codes.fit / np.sqrt(max(self.size - 1, 1)) * codes.length
        error = ERROR_FACTOR * self.length[:, None] * spread + self.step[:, None] * (codes.length / codes.fit) / 2
        return about_centre + codes.at_centre + self.at_centre[:, None] - self.centre_square, error


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _search(queries, centre: np.ndarray, turn: np.ndarray, k: int):
    """Each task's k nearest candidates of every query in the block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, ids, vectors = queries.value
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        query = Query(vectors / norms[:, None], centre, turn)
        best = [np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)]
        worst = np.full(len(rows), -np.inf)
        for batch in batches:
            all_rows, all_ids, all_vectors = batch["row"].to_numpy(), batch["vec_id"].to_numpy(), _matrix(batch["vector"])
            step = max(k + 1, TILE_PAIRS // len(rows))
            for first in range(0, len(batch), step):
                own, own_ids, tile = (x[first:first + step] for x in (all_rows, all_ids, all_vectors))
                lengths = np.sqrt(np.einsum("ij,ij->i", tile, tile))
                estimate, error = query.estimates(Codes(tile / lengths[:, None], centre, turn))
                if len(own) > k and np.isinf(worst).any():  # a first floor: k + 1 others are at least this near
                    lowest = np.partition(estimate - error, len(own) - k - 1, axis=1)[:, len(own) - k - 1]
                    floor = np.maximum(worst, lowest)
                else:
                    floor = worst
                q, c = np.nonzero(estimate + error >= floor[:, None])
                other = rows[q] != own[c]
                q, c = q[other], c[other]
                score = np.concatenate([np.einsum("ij,ij->i", vectors[q[s:s + 65536]], tile[c[s:s + 65536]]) for s in range(0, len(q), 65536)] or [np.empty(0)])
                score /= norms[q] * lengths[c]
                best = [np.concatenate(x) for x in zip(best, (q, score, own_ids[c]))]
                order = np.lexsort((best[2], -best[1], best[0]))
                best = [x[order] for x in best]
                rank = np.arange(len(order)) - np.searchsorted(best[0], best[0])
                best = [x[rank < k] for x in best]
                full = np.bincount(best[0], minlength=len(rows)) == k
                last = np.searchsorted(best[0], np.arange(len(rows)), "right") - 1
                worst = np.where(full, best[1][last] if len(last) and len(best[1]) else worst, worst)
        yield pa.record_batch([pa.array(rows[best[0]]), pa.array(ids[best[0]]), pa.array(best[2]), pa.array(best[1])],
                              ["row", "query_id", "vec_id", "score"])
    return run


def nearest(vectors: DataFrame, is_query, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """query_id, rank, vec_id and score (cosine in double precision) of each query's k nearest other rows.

    is_query is a condition on the identifier column. Nearest first, ties to the smaller vec_id; all
    candidates if there are fewer than k. Rows with a null identifier, and vectors that are
    null, empty, zero, of another length than most rows' or that hold null or non-finite components, take no part.
    A repeated row is a candidate for its copies. Every row meets every query as a code; the error bound leaves out
    a true neighbour with odds of about 1 in 10,000. Queries are searched in blocks of bounded size.
    """
    vector = F.col(vector_column).cast("array<double>")
    usable = (F.col(id_column).isNotNull() & (F.size(vector) > 0)
              & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0))
    rows = stored(vectors.where(usable).select(F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("long").alias("vec_id"),
                                               vector.alias("vector"), is_query.alias("is_query")), "vectors")
    schema = "query_id long, rank int, vec_id long, score double"
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.sum(F.col("is_query").cast("long")).alias("queries")).sort(F.desc("n"), "size").first()
    if not sizes or not sizes["queries"]:
        return vectors.sparkSession.createDataFrame([], schema)
    size = sizes["size"]
    rows = rows.where(F.size("vector") == size)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    centre = np.array(rows.select(length.alias("length"), "vector")
                      .agg(*(F.avg(F.col("vector")[i] / F.col("length")) for i in range(size))).first(), np.float64)
    turn, found = rotation(size), None
    blocks = -(-sizes["queries"] * size * 8 // QUERY_BYTES)
    for n in range(blocks):
        own = rows.where(F.col("is_query") & (F.pmod(F.xxhash64("row"), F.lit(blocks)) == n)).select("row", "vec_id", "vector").toArrow().combine_chunks()
        if len(own):
            block = vectors.sparkSession.sparkContext.broadcast((own["row"].to_numpy(), own["vec_id"].to_numpy(), _matrix(own["vector"].combine_chunks())))
            part = rows.select("row", "vec_id", "vector").mapInArrow(_search(block, centre, turn, k), "row long, query_id long, vec_id long, score double")
            found = part if found is None else found.union(part)
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
