"""Token counts of whole texts by a finite-state transducer compiled from a piece vocabulary.

The transducer reads a text character by character. Its state holds the last characters that a piece may still
continue from, and for each of these places the piece that ends there in the tokens of the text so far. A new character
ends exactly one piece that its predecessor tolerates, so each transition has one target, and the number of
tokens that it adds (or takes back, where pieces join). Transitions are compiled when they first occur
in a Python worker, and kept there for its later tasks.

No piece reaches into the next word, so the state at the start of a word is always the same. A chunk of text
therefore has a state map: the characters before its first word, the tokens of its whole words, and the characters
of its last one. Maps compose associatively. The chunks of a long text are rows of their own, which any tasks may
count, and a scan over their maps in order gives the count of the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorwatch.llm.hashing import text_slices
from sectorwatch.llm.piece_codec import Merges
from sectorwatch.llm.segments import SPACE, apart, marked_segments

CHUNK_CHARS = 1 << 20
MOST_STATES = 1 << 18
WORD_START = re.compile(f"(?<=[^{SPACE}])(?={SPACE})")


class StateMap(NamedTuple):
    """What a stretch of text does: head before the first word start, tokens between, tail after the last.

    tail is None if no word starts in it; head is then all of it.
    """

    head: str
    tokens: int = 0
    tail: str | None = None


class State(dict):
    """Transitions by character, as (next state, tokens added)."""

    __slots__ = ("machine", "text", "ends")

    def __init__(self, machine: Transducer, text: str, ends: tuple[tuple[int | None, int], ...]) -> None:
        self.machine, self.text, self.ends = machine, text, ends

    def __missing__(self, character: str) -> tuple[State, int]:
        self[character] = step = self.machine.step(self, character)
        return step


class Transducer:
    """The states compiled so far; start is the one before a word."""

    def __init__(self, model: bytes) -> None:
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        if library.normalize(" a  b\n") != f"{SPACE * 2}a{SPACE * 2}b\n":
            raise ValueError("this vocabulary changes texts before it splits them")
        self.merges = Merges(library)
        self.pieces = self.merges.pieces
        self.names = {n: piece for piece, n in self.pieces.items()}
        self.openings = {piece[:k] for piece in self.pieces for k in range(1, len(piece))}
        touching = {piece[k:k + 2] for piece in self.pieces for k in range(len(piece) - 1)}
        if any(a != SPACE and b == SPACE for a, b in touching):
            raise ValueError("a piece of this vocabulary crosses the start of a word")
        self.apart = apart(touching)
        self._reset()

    def _reset(self) -> None:
        self.tolerated: dict[tuple[int | None, int], bool] = {}
        self.start = State(self, "", ((None, 0),))
        self.states = {("", ((None, 0),)): self.start}

    def _tolerates(self, left: int | None, right: int) -> bool:
        """Whether two pieces stay as they are next to each other."""
        if (pair := (left, right)) not in self.tolerated:
            own = [n for n in pair if n is not None]
            self.tolerated[pair] = self.merges.one([self.pieces.get(c, -1) for n in own for c in self.names[n]]) == own
        return self.tolerated[pair]

    def step(self, state: State, character: str) -> tuple[State, int]:
        """Compiles a transition."""
        if character not in self.pieces:  # one token per byte; nothing joins with it
            return self.start, len(character.encode())
        text = state.text + character
        for start in range(len(text)):
            piece = self.pieces.get(text[start:])
            if piece is not None and self._tolerates(None, piece) and self._tolerates(state.ends[start][0], piece):
                tokens = state.ends[start][1] + 1
                break
        kept = next((k for k in range(len(text)) if text[k:] in self.openings), len(text))
        key = text[kept:], tuple((end, n - tokens) for end, n in (*state.ends, (piece, tokens))[kept:])
        if key not in self.states:
            self.states[key] = State(self, *key)
        return self.states[key], tokens - state.ends[-1][1]

    def count(self, word: str) -> int:
        """Tokens of a stretch of text that starts a word."""
        state, total = self.start, 0
        for character in word:
            state, tokens = state[character]
            total += tokens
        return total

    def mapped(self, chunk: str) -> StateMap:
        """The state map of a chunk in which each space is written as SPACE."""
        head, *rest = WORD_START.split(chunk)
        return StateMap(head, sum(map(self.count, rest[:-1])), rest[-1]) if rest else StateMap(head)

    def composed(self, left: StateMap, right: StateMap) -> StateMap:
        """The map of two neighbouring stretches."""
        if left.tail is None:
            edge = self.mapped(left.head + right.head)
            if right.tail is None:
                return edge
            between = 0 if edge.tail is None else edge.tokens + self.count(edge.tail)
            return StateMap(edge.head, between + right.tokens, right.tail)
        edge = self.mapped(left.tail + right.head)
        if right.tail is None:
            return StateMap(left.head, left.tokens, edge.head) if edge.tail is None else StateMap(
                left.head, left.tokens + self.count(edge.head) + edge.tokens, edge.tail)
        return StateMap(left.head, left.tokens + self.total(edge) + right.tokens, right.tail)

    def total(self, whole: StateMap) -> int:
        """Tokens of a stretch that starts a word."""
        return self.count(whole.head) + whole.tokens + self.count(whole.tail or "")

    def count_all(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; every distinct word runs through the states once."""
        if len(self.states) > MOST_STATES:
            self._reset()
        marked = pc.replace_substring(texts, " ", SPACE)
        marked = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(SPACE, marked, ""))
        segments, bounds = marked_segments(marked, self.apart)
        segments = segments.dictionary_encode()
        distinct = np.array([self.count(word.decode()) for word in segments.dictionary.to_pylist()], np.int64)
        return np.diff(np.concatenate([[0], np.cumsum(distinct[segments.indices.to_numpy()])]).astype(np.int64)[bounds])


def _compiled(shared) -> Transducer:
    """The transducer of this Python worker.

    A worker keeps broadcast values from task to task, so what one task compiles serves the next ones too.
    """
    kept = shared.value
    if "transducer" not in kept:
        kept["transducer"] = Transducer(kept["model"])
    return kept["transducer"]


def _count(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _compiled(shared)
        for batch in batches:
            counts = np.zeros(len(batch), np.int64)
            for first, texts in text_slices(batch["text"]):
                counts[first:first + len(texts)] = transducer.count_all(texts)
            yield pa.record_batch([batch["doc_id"], batch["n_bytes"], pa.array(counts)], ["doc_id", "n_bytes", "n_tokens"])
    return run


def _map_chunks(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _compiled(shared)
        for batch in batches:
            for row in range(len(batch)):
                maps = [transducer.mapped(batch["chunk"][row].as_py())]
                yield pa.record_batch([batch["row"].slice(row, 1), batch["place"].slice(row, 1), *(pa.array([x], t) for x, t in zip(maps[0], (pa.string(), pa.int64(), pa.string())))],
                                      ["row", "place", *StateMap._fields])
    return run


def _scan(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _compiled(shared)
        for batch in batches:
            for row, maps in zip(batch["row"].to_pylist(), batch["maps"]):
                whole = reduce(transducer.composed, (StateMap(m["head"], m["tokens"], m["tail"]) for m in maps.as_py()))
                yield pa.record_batch([pa.array([row], pa.int64()), pa.array([transducer.total(whole)], pa.int64())], ["row", "n_tokens"])
    return run


def _long_counts(rows: DataFrame, shared, chunk_chars: int) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of long texts, whose chunks are dealt out to all tasks."""
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    marked = F.concat(F.lit(SPACE), F.translate("text", " ", SPACE))
    places = F.sequence(F.lit(0), F.floor(F.length("text") / chunk_chars).cast("int"))
    chunks = (rows.select("row", marked.alias("marked"), F.explode(places).alias("place"))
              .select("row", "place", F.substring("marked", F.col("place") * chunk_chars + 1, F.lit(chunk_chars)).alias("chunk")))
    maps = chunks.repartition("row", "place").mapInArrow(_map_chunks(shared), "row long, place int, head string, tokens long, tail string")
    maps = maps.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("place", *StateMap._fields))).alias("maps"))
    return rows.drop("text").join(maps.mapInArrow(_scan(shared), "row long, n_tokens long"), "row").select("doc_id", "n_bytes", "n_tokens")


def token_counts(documents: DataFrame, model: bytes, context: int = 4096, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Per row: doc_id, n_bytes (UTF-8), n_tokens, and over_limit, whether it has more tokens than context.

    model is the content of a sentencepiece model file. Null texts count as empty, with no tokens. Texts of more than
    chunk_chars characters are counted in chunks. Repeated rows each get a row; further columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    sent = documents.sparkSession.sparkContext.broadcast({"model": model})
    long = F.length("text") > chunk_chars
    short = rows.where(~long).mapInArrow(_count(sent), "doc_id long, n_bytes long, n_tokens long")
    return short.union(_long_counts(rows.where(long), sent, chunk_chars)).withColumn("over_limit", F.col("n_tokens") > context)
