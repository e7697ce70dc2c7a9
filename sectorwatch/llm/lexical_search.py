"""The highest-scoring documents for each query text, by the terms they share (Block-Max MaxScore).

One pass over the documents keeps the terms that queries hold, with their counts. Documents are then indexed in
shards: a shard is one row with a list of documents per term, packed in blocks, and the highest impact of
every list and block. Each shard is searched on its own. Terms whose highest impacts together cannot
reach the score of the worst document in the heap never propose a document; for those that the other terms
propose, the block's highest impact tells whether its list can matter before the block is unpacked. The
heaps of all shards are merged at the end.

Documents are never shuffled, and queries go to the executors in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sectorwatch.llm.hashing import WordHasher, text_slices
from sectorwatch.llm.tables import FILTER_BITS, is_set, received, sent, slots_of, stored

#: ASCII letters and digits and everything beyond ASCII make up terms.
SEPARATORS = bytes(n for n in range(128) if not chr(n).isalnum())
BLOCK = 128
SHARD_DOCUMENTS, SHARD_POSTINGS = 1 << 16, 1 << 22
QUERY_BYTES = 16 << 20


def _counted(known):
    """Rows (doc_id, n_terms, terms, counts): how often a text holds which known terms, and its length in terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, hasher = known.value, WordHasher(SEPARATORS)
        for batch in batches:
            for first, texts in text_slices(batch["text"]):
                words, bounds = hasher.words(texts)
                owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
                if table is not None:
                    asked = is_set(table, (words & np.uint64(FILTER_BITS - 1)).astype(np.int64))
                    words, owner = words[asked], owner[asked]
                order = np.lexsort((words, owner))
                words, owner = words[order], owner[order]
                starts = np.flatnonzero(np.append(True, (words[1:] != words[:-1]) | (owner[1:] != owner[:-1]))[:len(words)])
                counts = np.diff(np.append(starts, len(words))).astype(np.int32)
                ends = pa.array(np.searchsorted(owner[starts], np.arange(len(texts) + 1)).astype(np.int32))
                yield pa.record_batch([batch["doc_id"].slice(first, len(texts)), pa.array(np.diff(bounds)),
                                       pa.ListArray.from_arrays(ends, pa.array(words[starts].view(np.int64))),
                                       pa.ListArray.from_arrays(ends, pa.array(counts))], ["doc_id", "n_terms", "terms", "counts"])
    return run


def term_counts(texts: DataFrame, known: np.ndarray | None = None) -> DataFrame:
    """(doc_id, n_terms, terms, counts) of each row (doc_id, text); with known, only terms in that bit table are listed."""
    return texts.mapInArrow(_counted(texts.sparkSession.sparkContext.broadcast(known)), "doc_id long, n_terms long, terms array<long>, counts array<int>")


class Shard(NamedTuple):
    """An index over some documents. Lists lie one after another, each padded to whole blocks.

    bounds holds the first block of each term's list; first the first document of each block, and gaps and counts the
    distance from it and the occurrences of each posting. list_best and block_best are highest impacts.
    """

    doc_ids: np.ndarray
    damping: np.ndarray
    terms: np.ndarray
    bounds: np.ndarray
    first: np.ndarray
    gaps: np.ndarray
    counts: np.ndarray
    list_best: np.ndarray
    block_best: np.ndarray

    def unpacked(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(documents, impacts) of the postings of some blocks."""
        counts = self.counts[blocks].astype(np.int64)
        used = counts > 0
        documents = (self.first[blocks][:, None] + self.gaps[blocks])[used]
        return documents, impact(counts[used], self.damping[documents])


def impact(counts: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """What a term adds to a score for a weight of 1: it saturates with the occurrences, sooner in short documents."""
    return 1_000_000_000 * counts // (1000 * counts + 12 * damping)


def indexed(doc_ids: np.ndarray, damping: np.ndarray, documents: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> Shard:
    """A shard over postings (document, term, count), documents as places in doc_ids."""
    order = np.lexsort((documents, terms))
    documents, terms, counts = documents[order], terms[order], counts[order]
    starts = np.flatnonzero(np.append(True, terms[1:] != terms[:-1])[:len(terms)])
    sizes = np.diff(np.append(starts, len(terms)))
    blocks = -(-sizes // BLOCK)
    bounds = np.concatenate([[0], np.cumsum(blocks)]).astype(np.int64)
    place = np.arange(len(terms)) + np.repeat(bounds[:-1] * BLOCK - starts, sizes)
    heads = place % BLOCK == 0
    first = documents[heads].astype(np.int32)
    gaps, held = np.zeros((2, bounds[-1] * BLOCK), np.int32)
    gaps[place], held[place] = documents - first[place // BLOCK], counts
    impacts = np.zeros(len(held), np.int64)
    impacts[place] = impact(counts.astype(np.int64), damping[documents])
    block_best = impacts.reshape(-1, BLOCK).max(1, initial=0)
    narrow = [x.astype(np.min_scalar_type(int(x.max(initial=0)))).reshape(-1, BLOCK) for x in (gaps, held)]
    return Shard(doc_ids, damping, terms[starts], bounds, first, *narrow,
                 np.maximum.reduceat(block_best, bounds[:-1]) if len(starts) else block_best, block_best)


def best_documents(shard: Shard, terms: np.ndarray, weights: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, scores) of the highest-scoring documents of a shard for a query's weighted terms."""
    at = np.minimum(np.searchsorted(shard.terms, terms), max(len(shard.terms) - 1, 0))
    held = shard.terms[at] == terms if len(shard.terms) else np.zeros(len(terms), bool)
    at, weights = at[held], weights[held]
    limits = weights * shard.list_best[at]
    order = np.argsort(limits, kind="stable")
    at, weights, reach = at[order], weights[order], np.cumsum(limits[order])
    scores, floor, last = np.zeros(len(shard.doc_ids), np.int64), 1, len(at)
    # From the strongest list down; the lists left over when their joint limit falls below the floor are not essential.
    while last and reach[last - 1] >= floor:
        last -= 1
        documents, impacts = shard.unpacked(np.arange(shard.bounds[at[last]], shard.bounds[at[last] + 1]))
        scores[documents] += weights[last] * impacts
        if np.count_nonzero(scores) >= most:
            floor = max(floor, int(np.partition(scores, -most)[-most]))
    found = np.flatnonzero(scores)
    for k in range(last - 1, -1, -1):
        found = found[scores[found] + reach[k] >= floor]
        low, high = shard.bounds[at[k]], shard.bounds[at[k] + 1]
        block = np.maximum(low + np.searchsorted(shard.first[low:high], found, "right") - 1, low)
        below = reach[k - 1] if k else 0
        hopeful = scores[found] + weights[k] * shard.block_best[block] + below >= floor
        found, block = found[hopeful], block[hopeful]
        if not len(found):
            break
        documents, impacts = shard.unpacked(np.unique(block))
        mine = np.isin(documents, found, assume_unique=True)
        scores[documents[mine]] += weights[k] * impacts[mine]
        if len(found) >= most:
            floor = max(floor, int(np.partition(scores[found], -most)[-most]))
    found = found[scores[found] >= floor]
    best = found[np.lexsort((shard.doc_ids[found], -scores[found]))[:most]]
    return best, scores[best]


def _shards(n_documents: int, n_terms: int):
    """Builds shards from rows of term_counts; each becomes a row of its arrays' bytes."""
    def built(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        lengths = table["n_terms"].to_numpy()
        damping = 75 + 25 * lengths * n_documents // max(n_terms, 1)
        owner = np.repeat(np.arange(len(table)), pa.compute.list_value_length(table["terms"]).to_numpy())
        values = [pa.compute.list_flatten(table[c]).to_numpy() for c in ("terms", "counts")]
        shard = indexed(table["doc_id"].to_numpy(), damping, owner, *values)
        return pa.record_batch([pa.array([x.tobytes()], pa.binary()) for x in shard] + [pa.array([",".join(x.dtype.str for x in shard)])],
                               [*Shard._fields, "types"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, postings = [], 0
        for batch in batches:
            for k in range(0, len(batch), 1 << 12):
                part = batch.slice(k, 1 << 12)
                rows.append(part)
                postings += len(pa.compute.list_flatten(part["terms"]))
                if sum(map(len, rows)) >= SHARD_DOCUMENTS or postings >= SHARD_POSTINGS:
                    yield built(rows)
                    rows, postings = [], 0
        if rows:
            yield built(rows)
    return run


def _searched(queries, most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = received(queries)
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(*(np.frombuffer(row[name], kind) for name, kind in zip(Shard._fields, row["types"].split(","))))
                shard = shard._replace(gaps=shard.gaps.reshape(-1, BLOCK), counts=shard.counts.reshape(-1, BLOCK))
                for item, terms, weights in asked:
                    best, scores = best_documents(shard, terms, weights, most)
                    yield pa.record_batch([pa.array(np.full(len(best), item)), pa.array(shard.doc_ids[best]), pa.array(scores)], ["item_id", "doc_id", "score"])
    return run


def ranked_documents(documents: DataFrame, items: DataFrame, most: int = 20) -> DataFrame:
    """Rows (item_id, rank, doc_id, score): for each item its documents with the highest scores above 0, best first.

    A term weighs floor(1000 * ln((2N + 2) / (2df + 1))), for N documents with any term and df with this one; each time
    an item holds a term, the term adds its weight times its impact in the document. Equal scores
    rank by ascending doc_id. Null texts have no terms. Rows without an id are left out, repeated documents each take a
    rank, and of items with one item_id the texts count as one. Further columns are ignored.
    """
    spark = documents.sparkSession
    documents, items = (df.select(F.col(key).cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id IS NOT NULL AND text IS NOT NULL")
                        for df, key in ((documents, "doc_id"), (items, "item_id")))
    asked = stored(term_counts(items).select("doc_id", F.explode(F.arrays_zip("terms", "counts")).alias("t")).groupBy("doc_id", F.col("t.terms").alias("term"))
                   .agg(F.sum("t.counts").alias("times")), "query-terms")
    known = slots_of(asked.select(F.col("term").bitwiseAND(F.lit(FILTER_BITS - 1)).alias("slot")))
    counted = stored(term_counts(documents, known), "term-counts")
    total = counted.agg(F.count_if(F.col("n_terms") > 0).alias("documents"), F.coalesce(F.sum("n_terms"), F.lit(0)).alias("terms")).first()
    held = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * total["documents"] + 2) / (2 * F.col("df") + 1)))
    asked = stored(asked.join(held, "term").select("doc_id", "term", (weight * F.col("times")).alias("weight")).where("weight > 0"), "query-weights")
    shards = stored(counted.mapInArrow(_shards(total["documents"], total["terms"]), ", ".join([*(f"{f} binary" for f in Shard._fields), "types string"])), "search-shards")
    blocks = -(-16 * asked.count() // QUERY_BYTES) or 1
    heaps = []
    for n in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)) == n).toPandas().sort_values(["doc_id", "term"])
        queries = [(int(item), rows["term"].to_numpy(), rows["weight"].to_numpy()) for item, rows in own.groupby("doc_id")]
        heaps.append(shards.mapInArrow(_searched(sent(spark, queries), most), "item_id long, doc_id long, score long"))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return reduce(DataFrame.union, heaps).select("item_id", F.row_number().over(best).alias("rank"), "doc_id", "score").where(F.col("rank") <= most)
