"""Packs tokenised documents into as few fixed-length training sequences as it can.

Documents are dealt over partitions, and each partition packs its own by best-fit decreasing.
Dual feasible functions of the lengths then give a number of sequences that no packing of
the partition can beat. A partition that meets its bound is final. The others have a gap: they keep
their full sequences and exchange the documents of the rest, which are dealt over fewer
partitions of the same size and packed again, until all fit one partition or an exchange settles
less than half of them.
"""

from __future__ import annotations

import json
import re
import string
import zlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sectorwatch.llm.hashing import text_slices
from sectorwatch.llm.tables import stored

#: Text that a task takes apart at once; its words and ids need some thirty times as much memory.
SLICE_BYTES = 2 << 20
CAPACITY = 2048
PARTITION_PIECES = 200_000
MOST_WORDS = 1 << 20
#: A rule of pre-tokenizers (CLIP's) that ends a match where letters end and after each digit, whatever follows.
LETTERS_APART = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PIECE_COLUMNS = "doc_id long, piece int, start long, length long, ids_crc32 long"


def word_ends(definition: str) -> str | None:
    """Pattern of a letter or digit and a punctuation mark that the tokenizer always parts; None if its rules are others.

    Marks of special strings are left out, since a special string is one token.
    """
    rules = json.loads(definition)
    first = ((rules.get("pre_tokenizer") or {}).get("pretokenizers") or [{}])[0]
    if (first.get("pattern"), first.get("behavior"), first.get("invert")) != ({"Regex": LETTERS_APART}, "Removed", True):
        return None
    special = "".join(token["content"] for token in rules.get("added_tokens") or [])
    return f"([A-Za-z0-9À-ÖØ-öø-ÿ])([{re.escape(''.join(c for c in string.punctuation if c not in special))}])"


class WordTokenizer:
    """Token ids of texts under a tokenizer that never joins what white space parts.

    Each distinct word is tokenised once and kept; texts are put together from the kept ids.
    Punctuation after a word counts as a word of its own where the tokenizer parts them anyway.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.word_ends = word_ends(definition)
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {"": 0}
        self.ids, self.bounds = np.zeros(0, np.uint32), np.zeros(2, np.int64)

    def _learn(self, new: list[str]) -> None:
        found = self.tokenizer.encode(new, is_pretokenized=True, add_special_tokens=False)
        ids, owners = found.ids, found.word_ids
        if None in owners:  # special strings inside words carry no word number
            each = [self.tokenizer.encode(w, add_special_tokens=False).ids for w in new]
            ids, sizes = [i for x in each for i in x], [len(x) for x in each]
        else:
            sizes = np.bincount(np.array(owners, np.int64), minlength=len(new))
        self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes, dtype=np.int64)])
        self.ids = np.concatenate([self.ids, np.array(ids, np.uint32)])

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, each followed by end; bounds of each text's ids)."""
        texts = pc.replace_substring(texts, "\n", " ")
        if self.word_ends:
            texts = pc.replace_substring_regex(texts, self.word_ends, r"\1 \2")
        parts = pc.split_pattern(texts, " ")
        words = parts.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False)  # far faster than to_pylist
        if len(self.places) > MOST_WORDS:
            self._forget()
        places = np.fromiter(map(self.places.get, distinct, repeat(-1)), np.int64, len(distinct))
        if len(unknown := np.flatnonzero(places < 0)):
            places[unknown] = len(self.places) + np.arange(len(unknown))
            self._learn(distinct[unknown].tolist())
        places = places[words.indices.to_numpy()]
        sizes = self.bounds[places + 1] - self.bounds[places]
        ends = sizes.cumsum()
        last_word = np.cumsum(pc.list_value_length(parts).to_numpy()) - 1
        at = np.repeat(self.bounds[places] - (ends - sizes), sizes) + np.arange(ends[-1])
        return np.insert(self.ids[at], ends[last_word], end), np.concatenate([[0], ends[last_word] + np.arange(1, len(texts) + 1)])


def _tokenizer(shared) -> WordTokenizer:
    """The tokenizer of this Python worker.

    A worker keeps broadcast values from task to task, so words that one task tokenises serve the next ones too.
    """
    kept = shared.value
    if "tokenizer" not in kept:
        kept["tokenizer"] = WordTokenizer(kept["definition"])
    return kept["tokenizer"]


def _cut(shared, capacity: int, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared)
        for batch in batches:
            for first, texts in text_slices(batch["text"], SLICE_BYTES):
                ids, bounds = tokenizer.encode(texts, end)
                data, rows = memoryview(ids.astype("<u4")).cast("B"), []
                for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist()), first):
                    for piece, start in enumerate(range(a, b, capacity)):
                        stop = min(start + capacity, b)
                        rows.append((row, piece, start - a, stop - start, zlib.crc32(data[4 * start:4 * stop])))
                row, piece, *values = zip(*rows)
                yield pa.record_batch([batch["doc_id"].take(pa.array(row)), pa.array(piece, pa.int32()), *(pa.array(v, pa.int64()) for v in values)],
                                      ["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def token_pieces(documents: DataFrame, definition: str, capacity: int = CAPACITY, end: int = 0) -> DataFrame:
    """Pieces of at most capacity tokens: doc_id, piece, start, length and the CRC-32 of the token ids.

    definition is the content of a tokenizer's JSON file. Each text's ids are followed by
    end; a null text counts as empty, so it has that one token. Only documents of
    more than capacity tokens are cut.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast({"definition": definition})
    return rows.mapInArrow(_cut(shared, capacity, end), PIECE_COLUMNS)


def stored_pieces(documents: DataFrame, definition: str, capacity: int = CAPACITY) -> DataFrame:
    """token_pieces as a stored table, so that packing does not tokenise again."""
    return stored(token_pieces(documents, definition, capacity), "token-pieces")


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing can beat, by two families of dual feasible functions."""
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    best = -(-int(counts @ sizes) // capacity)
    count_from, size_from = (np.concatenate([np.cumsum(x[::-1])[::-1], [0]]) for x in (counts, counts * sizes))
    small = np.arange(1, capacity // 2 + 1)  # lengths under `small` count nothing, those over capacity - small a whole sequence
    total = count_from[capacity - small + 1] * capacity + size_from[small] - size_from[capacity - small + 1]
    best = max(best, int(-(-total // capacity).max(initial=0)))
    for k in range(1, 64):  # a share of k + 1 parts rounds down to k-ths, unless it is exact
        parts = (k + 1) * sizes
        scaled = np.where(parts % capacity == 0, sizes * k, parts // capacity * capacity)
        best = max(best, -(-int(counts @ scaled) // (k * capacity)))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sequence, offset) of each length, placed longest first where the least room is left; room left per sequence."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, room = 0, []  # bit r of rooms: some sequence has room for exactly r more
    for n in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[n])
        if fitting := rooms >> need:
            left = need + (fitting & -fitting).bit_length() - 1
            own = open_by_room[left].pop()
            if not open_by_room[left]:
                rooms ^= 1 << left
        else:
            left, own = capacity, len(room)
            room.append(capacity)
        sequence[n], offset[n] = own, capacity - left
        room[own] = left = left - need
        if left:
            if not open_by_room[left]:
                rooms |= 1 << left
            open_by_room[left].append(own)
    return sequence, offset, np.array(room, np.int64)


def _pack(capacity: int, turn: int):
    """Packs a partition; `settled` tells the rows of final sequences from those to exchange."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        batches = list(batches)
        if not sum(map(len, batches)):
            return
        rows = pa.Table.from_batches(batches).combine_chunks().sort_by([(c, "ascending") for c in ("length", "doc_id", "piece", "ids_crc32")])
        lengths = rows["length"].to_numpy()
        sequence, offset, room = best_fit(lengths, capacity)
        gap = len(room) - lower_bound(lengths, capacity)
        settled = np.full(len(rows), True) if gap <= 0 else room[sequence] == 0
        first = (turn << 56) + (TaskContext.get().partitionId() << 32)
        for column, values in (("sequence_id", first + sequence), ("offset", offset), ("settled", settled)):
            rows = rows.append_column(column, pa.array(values))
        yield from rows.to_batches(max_chunksize=50_000)
    return run


def packed(pieces: DataFrame, capacity: int = CAPACITY, partition_pieces: int = PARTITION_PIECES) -> DataFrame:
    """pieces with sequence_id and offset: its place in a sequence of at most capacity tokens.

    pieces has the columns of token_pieces, with lengths from 1 to capacity. Offsets are gapless
    from 0. Repeated rows are placed one by one, and an empty table stays empty.
    """
    schema = f"{PIECE_COLUMNS}, sequence_id long, offset long, settled boolean"
    done = pieces.where(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rest, turn, before = pieces.where(F.col("length") < capacity), 0, None
    while left := rest.count():
        parts = -(-left // partition_pieces)
        dealt = rest.repartition(parts) if parts > 1 else rest.coalesce(1)
        tried = stored(dealt.mapInArrow(_pack(capacity, turn), schema), "packed-pieces")
        # The last turn: all in one partition, or the exchange hardly settles any more.
        final = F.lit(True) if parts == 1 or before and 2 * left > before else F.col("settled")
        done = done.union(tried.where(final).drop("settled"))
        rest, turn, before = tried.where(~final).select(pieces.columns), turn + 1, left
    return done
