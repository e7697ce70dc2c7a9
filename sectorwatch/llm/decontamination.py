"""Finds benchmark items inside training documents, word substitutions included.

Both sides are hashed under fixed spaced seeds: masks over consecutive words that ignore
selected places. A document that repeats an item of 8 words with one of them replaced, or one of
12 words with two replaced, still shares a seed with it wherever the replaced words lie. Every
shared seed fixes an alignment of the document with the item; the aligned words are then compared
one by one. Where both sides repeat themselves, as number tables do, a hit that only continues another hit of the
same alignment is never looked up, and of the alignments that cover the same words the best one is reported.

Documents are never shuffled. The benchmark goes to the executors in blocks of bounded size;
a benchmark beyond one block takes one pass over the documents per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorwatch.llm.hashing import WordHasher, mix, text_slices
from sectorwatch.llm.tables import received, sent

MASKS = ("101101100101", "10110011101", "11011100101", "11001010111", "11111011")
#: Added for items too short for the others to get around every replaced word.
SHORT_MASKS = ("1110111", "1011111", "1111101")
BLOCK_BYTES = 32 << 20
FILTER_BITS = 22
LEAST_ITEM_WORDS = 8
#: Share of an item's words that makes a copy of the whole item, wherever the others lie.
COPY_SHARE = 5 / 6


def _seeds(words: np.ndarray, bounds: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """(hash, place of the first word) of each window under a mask that stays inside one text."""
    places = np.arange(max(0, len(words) - len(mask) + 1))
    out = np.full(len(places), int(mask, 2), np.uint64)
    for k in (k for k, used in enumerate(mask) if used == "1"):
        out += words[k:k + len(out)] * (mix(np.array([k + 1], np.uint64)) | np.uint64(1))
    text = np.searchsorted(bounds, places, "right")
    inside = places + len(mask) <= bounds[np.minimum(text, len(bounds) - 1)]
    return mix(out[inside]), places[inside]


def _recurrence(seeds: np.ndarray, places: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How many words before each place its seed last occurred in the same text; 0 if it did not."""
    order = np.lexsort((places, text, seeds))
    again = (seeds[order][1:] == seeds[order][:-1]) & (text[order][1:] == text[order][:-1])
    out = np.zeros(len(seeds), np.int64)
    out[order[1:][again]] = np.diff(places[order])[again]
    return out


class Items:
    """One block of the benchmark: its words and an index of their seeds."""

    def __init__(self, ids: list[int], texts: list[str], least_item_words: int = LEAST_ITEM_WORDS) -> None:
        words, bounds = WordHasher().words(pa.array(texts, pa.string()))
        first: dict[bytes, int] = {}
        for n in sorted(range(len(ids)), key=ids.__getitem__):
            item = words[bounds[n]:bounds[n + 1]]
            if len(item) >= max(least_item_words, 1):
                first.setdefault(item.tobytes(), ids[n])
        self.ids = np.array(list(first.values()), np.int64)
        lengths = np.array([len(x) // 8 for x in first], np.int64)
        self.words = np.frombuffer(b"".join(first), np.uint64)
        self.bounds = np.concatenate([[0], np.cumsum(lengths)])
        self.masks = (*MASKS, *SHORT_MASKS) if len(lengths) and lengths.min() < 13 else MASKS
        found = [_seeds(self.words, self.bounds, m) for m in self.masks]
        for size in sorted(set(lengths[lengths < LEAST_ITEM_WORDS].tolist())):  # no mask fits: found word for word
            self.masks += ("1" * size,)
            seeds, places = _seeds(self.words, self.bounds, self.masks[-1])
            own = lengths[np.searchsorted(self.bounds, places, "right") - 1] == size
            found.append((seeds[own], places[own]))
        seeds, places = map(np.concatenate, zip(*found))
        lag = _recurrence(seeds, places, np.searchsorted(self.bounds, places, "right"))
        order = np.lexsort((lag, seeds))
        self.places, self.seeds = places[order], np.unique(seeds)
        #: Index of the seed and its recurrence, in order.
        self.keys = (np.searchsorted(self.seeds, seeds[order]) << 32) + lag[order]
        self.known = np.zeros(1 << FILTER_BITS, bool)
        self.known[(self.seeds >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True

    def alignments(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Distinct (text, item, place in words of the item's first word) that share a seed."""
        found = [np.empty((0, 3), np.int64)]
        for mask in self.masks if len(self.seeds) else ():
            seeds, places = _seeds(words, bounds, mask)
            maybe = self.known[(seeds >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]
            seeds, places = seeds[maybe], places[maybe]
            at = np.minimum(np.searchsorted(self.seeds, seeds), len(self.seeds) - 1)
            hit = self.seeds[at] == seeds
            seeds, places, at = seeds[hit], places[hit], at[hit] << 32
            text = np.searchsorted(bounds, places, "right") - 1
            lag = _recurrence(seeds, places, text)
            # If both sides had this seed equally many words before, that hit has the same alignment.
            low, high = np.searchsorted(self.keys, at), np.searchsorted(self.keys, at + (1 << 32))
            same = [np.where(lag > 0, np.searchsorted(self.keys, at + lag, side), high) for side in ("left", "right")]
            low, times = np.concatenate([low, same[1]]), np.concatenate([same[0] - low, high - same[1]])
            there = self.places[np.repeat(low - (times.cumsum() - times), times) + np.arange(times.sum())]
            here, text = (np.repeat(np.tile(x, 2), times) for x in (places, text))
            item = np.searchsorted(self.bounds, there, "right") - 1
            found.append(np.unique(np.stack([text, item, here - there + self.bounds[item]], 1), axis=0))
        return np.unique(np.concatenate(found), axis=0)


def best_stretch(same: np.ndarray) -> tuple[int, int]:
    """(first, last + 1) of the aligned stretch where equal words most outweigh three times the others."""
    score = np.concatenate([[0], np.cumsum(np.where(same, 1, -3))])
    rise = score - np.minimum.accumulate(score)
    last = int(rise.argmax())
    return int(score[:last + 1][::-1].argmin() * -1 + last), last


def aligned_overlap(own: np.ndarray, words: np.ndarray, start: int, least_words: int) -> tuple[int, int, int] | None:
    """(equal words, first, last + 1) where words repeat an item laid over them from start on, if they do."""
    low, high = max(start, 0), min(start + len(own), len(words))
    same = words[low:high] == own[low - start:high - start]
    first, last = best_stretch(same)
    equal = int(same[first:last].sum())
    if equal < min(least_words, len(own)):
        first, last, equal = 0, len(same), int(same.sum())
        if equal < COPY_SHARE * len(own):
            return None
    return equal, low + first, low + last


def distinct_overlaps(found: list[tuple[int, int, int]], n_words: int) -> Iterator[tuple[int, int, int]]:
    """The overlaps that no better ones cover, with most equal words first.

    Those apart from all better ones come first, then those with more than half of their words still free.
    """
    taken = np.zeros(n_words, bool)
    ranked = sorted(found, key=lambda o: (-o[0], o[1], o[2]))
    for shared in (0, 0.5):
        for equal, first, last in ranked:
            if np.count_nonzero(taken[first:last]) <= shared * (last - first - 1):
                taken[first:last] = True
                yield equal, first, last


def _overlaps(items: Items, hasher: WordHasher, texts: pa.Array, least_words: int) -> Iterator[tuple[int, ...]]:
    """(row, item_id, first word, words, equal words) of each overlap."""
    for row, part in text_slices(texts):
        words, bounds = hasher.words(part)
        for (text, item), alignments in groupby(items.alignments(words, bounds).tolist(), lambda a: a[:2]):
            own, whole = items.words[items.bounds[item]:items.bounds[item + 1]], words[bounds[text]:bounds[text + 1]]
            found = [aligned_overlap(own, whole, start - int(bounds[text]), least_words) for *_, start in alignments]
            for equal, first, last in distinct_overlaps([o for o in found if o], len(whole)):
                yield text + row, int(items.ids[item]), first, last - first, equal


def _report(block, least_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, hasher = received(block), WordHasher()
        for batch in batches:
            if rows := list(_overlaps(items, hasher, batch["text"], least_words)):
                row, *values = zip(*rows)
                yield pa.record_batch([batch["doc_id"].take(pa.array(row)), *(pa.array(v, pa.int64()) for v in values)],
                                      ["doc_id", "item_id", "first_word", "n_words", "n_equal"])
    return run


def _leave_out(block, least_words: int, text_column: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, hasher = received(block), WordHasher()
        for batch in batches:
            keep = np.ones(len(batch), bool)
            keep[[row for row, *_ in _overlaps(items, hasher, batch.column(text_column), least_words)]] = False
            yield batch.filter(pa.array(keep))
    return run


def _blocks(benchmark: DataFrame, block_bytes: int, least_item_words: int) -> Iterator:
    """The benchmark as broadcast Items, each of about block_bytes of text at most."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("long"), F.lit(-1)).alias("item_id"), F.col("text").cast("string").alias("text"))
    items = items.where("text IS NOT NULL").groupBy("text").agg(F.min("item_id").alias("item_id"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = 1 if size <= block_bytes else -(-2 * size // block_bytes)
    for n in range(count):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(count)) == n).toPandas()
        yield sent(benchmark.sparkSession, Items(own["item_id"].tolist(), own["text"].tolist(), least_item_words))


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame, least_words: int = 12,
                       least_item_words: int = LEAST_ITEM_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Rows (doc_id, item_id, first_word, n_words, n_equal): where a document repeats an item.

    An overlap has at least least_words equal words in one aligned stretch, or five sixths of the
    whole item's words in their places. Of overlaps with one item that share most of their words, the best counts. Null
    or empty texts overlap with nothing, and so do items of fewer than least_item_words words: prose repeats
    short ones by chance. Items under eight words, if let in, are found where at least five sixths of their words stand,
    all of them next to each other. Equal items are reported under their
    smallest item_id, and a null item_id counts as -1. Repeated document rows each get their
    rows; further columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, item_id long, first_word long, n_words long, n_equal long"
    return reduce(DataFrame.union, [documents.mapInArrow(_report(block, least_words), schema) for block in _blocks(benchmark, block_bytes, least_item_words)])


def without_overlaps(documents: DataFrame, benchmark: DataFrame, least_words: int = 12,
                     least_item_words: int = LEAST_ITEM_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """documents without the rows that benchmark_overlaps reports; nothing is shuffled and all columns stay."""
    for block in _blocks(benchmark, block_bytes, least_item_words):
        documents = documents.mapInArrow(_leave_out(block, least_words, documents.columns.index("text")), documents.schema)
    return documents
