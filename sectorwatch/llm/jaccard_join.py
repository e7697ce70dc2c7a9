"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Two documents link when their sets of distinct five-word shingles have a similarity of at
least the threshold. The join is exact:

* *Rare first.* A table of fixed size counts all shingles of all documents by hash; every set is
  ordered by that count. Of a set of n only the first n - ceil(t n) + 1 shingles can be
  the first one shared with a similar set, so only these are shuffled.
* *Length and positions.* The place of a shared shingle in both sets bounds how many more they
  can share; pairs that cannot reach the threshold are never formed.
* *Hubs, then the rest.* Within the documents that share a prefix shingle, each is first paired
  with the one where the shingle stands earliest (the least edited copy). That joins a
  group of thousands of copies with about one pair per copy. Then every pair whose sides are still
  apart is formed, so no link between different groups is missed.
* *Verified once.* Each pair's whole sets are compared once, after a suffix filter.

Equal sets count as one throughout, so exact copies never form pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sectorwatch.llm.components import connected_components
from sectorwatch.llm.hashing import WordHasher, mix, shingle_sets, text_slices
from sectorwatch.llm.tables import filter_slot, is_set, long_column, slots_of, stored, unused_name

COUNT_BITS = 20
COUNT_BLOCK = 1 << 12
SUFFIX_RANGES = 64
#: Pairs of longs; a broadcast of them takes less than 64 MB.
BROADCAST_KEYS = 1_000_000


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit name of a set of shingles, whatever their order; never 0 but for the empty set."""
    if not len(shingles):
        return 0
    with np.errstate(over="ignore"):
        return int(mix(np.array([shingles.sum(dtype=np.uint64)]) + mix(np.array([len(shingles)], np.uint64)))[0]) or 1


def _describe(width: int):
    """Rows (doc_id, text_hash, n_shingles, set_id) for documents, and (block, counts) with the shingle counts."""
    names = ["doc_id", "text_hash", "n_shingles", "set_id", "block", "counts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, counts = WordHasher(), np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            sizes, keys = [], []
            for _, texts in text_slices(batch["text"]):
                sets = list(shingle_sets(texts, hasher, width))
                sizes += map(len, sets)
                keys += map(set_key, sets)
                counts += np.bincount((np.concatenate(sets) >> np.uint64(64 - COUNT_BITS)).astype(np.int64),
                                      minlength=len(counts))
            yield pa.record_batch([batch["doc_id"], batch["text_hash"], pa.array(sizes, pa.int64()), long_column(np.array(keys, np.uint64)),
                                   pa.nulls(len(keys), pa.int32()), pa.nulls(len(keys), pa.binary())], names)
        if counts.any():
            blocks = counts.astype(np.uint32).reshape(-1, COUNT_BLOCK)
            none = pa.nulls(len(blocks), pa.int64())
            yield pa.record_batch([none, none, none, none, pa.array(range(len(blocks)), pa.int32()),
                                   pa.array([x.tobytes() for x in blocks], pa.binary())], names)
    return run


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch["block"].to_pylist(), batch["counts"]):
            total[block] = total.get(block, 0) + np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64)
    yield pa.record_batch([pa.array(total.keys(), pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())],
                          ["block", "counts"])


def _shingle_counts(blocks: DataFrame) -> np.ndarray:
    """Counts of all shingles by the leading bits of their hash: 4 MB, however large the corpus."""
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    for block, values in blocks.repartition("block").mapInArrow(_add_counts, "block int, counts binary").collect():
        counts[block * COUNT_BLOCK:(block + 1) * COUNT_BLOCK] = np.frombuffer(values, np.int64)
    return np.minimum(counts, 0xFFFFFFFF).astype(np.uint32)


def _prefixes(counts, width: int, percent: int):
    """Rows (shingle, set_id, size, place) of each set's prefix; a task emits an equal set once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, table, seen = WordHasher(), counts.value, set()
        for batch in batches:
            for _, texts in text_slices(batch["text"]):
                parts, keys, sizes, lengths = [], [], [], []
                for shingles in shingle_sets(texts, hasher, width):
                    key, n = set_key(shingles), len(shingles)
                    if n and key not in seen:
                        seen.add(key)
                        length = n - -(-percent * n // 100) + 1
                        # sets are sorted by hash, so a stable sort by count orders ties by hash
                        order = np.argsort(table[(shingles >> np.uint64(64 - COUNT_BITS)).astype(np.int64)], kind="stable")
                        parts.append(shingles[order[:length]])
                        keys.append(key)
                        sizes.append(n)
                        lengths.append(length)
                if parts:
                    lengths = np.array(lengths)
                    places = np.arange(lengths.sum()) - np.repeat(lengths.cumsum() - lengths, lengths)
                    yield pa.record_batch([long_column(np.concatenate(parts)), long_column(np.repeat(np.array(keys, np.uint64), lengths)),
                                           pa.array(np.repeat(np.array(sizes, np.int32), lengths)), pa.array(places.astype(np.int32))],
                                          ["shingle", "set_id", "size", "place"])
    return run


def _whole_sets(wanted, width: int):
    """Rows (set_id, shingles) of the texts whose slot is wanted; a task emits an equal set once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, seen = WordHasher(), set()
        for batch in batches:
            mine = pa.array(is_set(wanted.value, batch["slot"].to_numpy()))
            for _, texts in text_slices(batch["text"].filter(mine)):
                found = {set_key(s): s for s in shingle_sets(texts, hasher, width)}
                found = {k: s for k, s in found.items() if k not in seen}
                seen |= found.keys()
                yield pa.record_batch([long_column(np.array(list(found), np.uint64)),
                                       pa.array([s.tobytes() for s in found.values()], pa.binary())], ["set_id", "shingles"])
    return run


def similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets reach the threshold; counts by hash range rule most others out first."""
    need = -(-percent * (len(x) + len(y)) // (100 + percent))
    if min(len(x), len(y)) < need:
        return False
    edges = np.arange(1, SUFFIX_RANGES, dtype=np.uint64) << np.uint64(64 - SUFFIX_RANGES.bit_length() + 1)
    in_x, in_y = (np.diff(np.searchsorted(s, edges), prepend=0, append=len(s)) for s in (x, y))
    in_x[-1], in_y[-1] = len(x) - in_x[:-1].sum(), len(y) - in_y[:-1].sum()
    if np.minimum(in_x, in_y).sum() < need:
        return False
    return len(np.intersect1d(x, y, assume_unique=True)) >= need


def _verify(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [similar(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64), percent)
                    for x, y in zip(batch["x"], batch["y"])]
            yield pa.record_batch([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _linked(pairs: DataFrame, documents: DataFrame, described: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set_ids whose whole sets are similar."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    one_each = described.join(ids, "set_id", "left_semi").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    wanted = documents.sparkSession.sparkContext.broadcast(slots_of(one_each.select(filter_slot("doc_id").alias("slot"))))
    sets = (documents.select("text", filter_slot("doc_id").alias("slot"))
            .mapInArrow(_whole_sets(wanted, width), "set_id long, shingles binary")
            .join(ids, "set_id", "left_semi").dropDuplicates(["set_id"]))
    # The sets lie by set_id after this one shuffle, for both sides of the pairs.
    x = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("x"))
    y = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("y"))
    return stored(x.join(pairs, "a").join(y, "b").select("a", "b", "x", "y")
                  .mapInArrow(_verify(percent), "a long, b long"), "similar-pairs")


def near_duplicates(documents: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Per row of documents: doc_id, n_shingles and component_id, the smallest doc_id linked with it.

    Also text_hash (xxhash64 of the text) and group_id, which is equal for the rows of a component and
    null for texts without words. documents needs doc_id and text; other columns are ignored. Texts with
    fewer words than width have their whole word sequence as one shingle. Null, empty and blank texts have no
    shingles, link with nothing and are their own component. Repeated rows each get a row.
    A null doc_id is never the smallest one of a component that has another.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    first = stored(documents.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        _describe(width), "doc_id long, text_hash long, n_shingles long, set_id long, block int, counts binary"), "shingle-counts")
    described = first.where("block IS NULL").drop("block", "counts")
    counts = documents.sparkSession.sparkContext.broadcast(
        _shingle_counts(first.where("block IS NOT NULL").select("block", "counts")))

    same = Window.partitionBy("shingle")
    shared = stored(
        documents.select("text").mapInArrow(_prefixes(counts, width, percent), "shingle long, set_id long, size int, place int")
        .withColumns({"hub": F.min(F.struct("place", "set_id", "size")).over(same),
                      "low": F.min("set_id").over(same), "high": F.max("set_id").over(same)})
        .where("low < high").drop("low", "high"), "shared-prefixes")

    def reachable(size_x, place_x, size_y, place_y) -> str:
        """Whether the shingles from the shared one on are enough; holds for the first shared one of any similar pair."""
        return (f"{100 + percent} * least({size_x} - {place_x}, {size_y} - {place_y})"
                f" >= {percent} * ({size_x} + {size_y})")

    pair = [F.least("set_id", "other").alias("a"), F.greatest("set_id", "other").alias("b")]
    to_hub = (shared.where("set_id <> hub.set_id").where(reachable("size", "place", "hub.size", "hub.place"))
              .withColumn("other", F.col("hub.set_id")).select(*pair).distinct())
    links = _linked(stored(to_hub, "hub-pairs"), documents, described, width, percent)
    roots = stored(connected_components(links), "hub-components")

    root_of = roots.select(F.col("node").alias("set_id"), "root")
    placed = (shared.select("shingle", "set_id", "size", "place", F.col("hub.set_id").alias("hub_id"))
              .join(root_of, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
              .join(root_of.select(F.col("set_id").alias("hub_id"), F.col("root").alias("hub_root")), "hub_id", "left")
              .withColumn("hub_root", F.coalesce("hub_root", "hub_id")))
    placed = stored(placed, "placed-prefixes")
    # Of two sets that are still apart, at least one is apart from the hub.
    apart = placed.where("root <> hub_root").select(
        "shingle", *(F.col(c).alias(f"{c}_x") for c in ("set_id", "size", "place", "root")))
    rest = (placed.join(apart, "shingle")
            .where(F.expr("root <> root_x") & F.expr(reachable("size", "place", "size_x", "place_x")))
            .withColumn("other", F.col("set_id_x")).select(*pair).distinct()
            .join(to_hub, ["a", "b"], "left_anti"))
    more = _linked(stored(rest, "remaining-pairs"), documents, described, width, percent)

    nodes = connected_components(links.union(more))
    rooted = (described.where("n_shingles > 0")
              .join(nodes.select(F.col("node").alias("set_id"), "root"), "set_id", "left")
              .withColumn("root", F.coalesce("root", "set_id")))
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    columns = ["doc_id", "n_shingles", "component_id", "text_hash"]
    return (rooted.join(smallest, "root").select(*columns, F.col("root").alias("group_id"))
            .union(described.where("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
                   .select(*columns, F.lit(None).cast("long"))))


def _hinted(keys: DataFrame) -> DataFrame:
    """keys, to be broadcast if they are few, so that whole texts need not be shuffled to drop some of them."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def one_of_each_group(documents: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """documents without all but one row of each near-duplicate group: the smallest doc_id, nulls last.

    Texts without words are in no group, so they all stay. Columns are kept as they are.
    """
    found = stored(near_duplicates(documents, percent, width).where("group_id IS NOT NULL"), "near-duplicates")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    first = found.groupBy("group_id").agg(F.min(order).alias("first"))
    others = stored(found.join(first, "group_id").withColumn("own", order).where("own <> first OR NOT own <=> first")
                    .select("doc_id", "text_hash").distinct(), "near-duplicates-to-drop")
    key, text_hash = unused_name(documents, "row_id"), unused_name(documents, "row_hash")
    keyed = documents.withColumns({key: F.col("doc_id").cast("long"), text_hash: F.xxhash64(F.col("text").cast("string"))})

    def listed(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        keys = _hinted(keys)
        return rows.join(keys, rows[key].eqNullSafe(keys["doc_id"]) & (rows[text_hash] == keys["text_hash"]), how)

    kept = listed(keyed, others, "left_anti")
    repeated = found.groupBy("doc_id", "text_hash").count().where("count > 1").select("doc_id", "text_hash")
    repeated = stored(repeated.join(others, ["doc_id", "text_hash"], "left_anti"), "repeated-rows")
    if not repeated.isEmpty():
        kept = listed(kept, repeated, "left_anti").union(listed(kept, repeated, "left_semi").dropDuplicates([key, text_hash]))
    return kept.drop(key, text_hash)
