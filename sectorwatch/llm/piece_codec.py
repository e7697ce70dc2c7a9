"""Encodes whole texts into the pieces of a merge-type vocabulary, and decodes them.

A text starts as single characters. An agenda holds every pair of neighbours that together make a piece, best
score first and leftmost among equals. The pair on top is joined, which puts its new neighbours on
the agenda, until none is left. Characters outside of the vocabulary become one piece per byte.

In most vocabularies no piece reaches into the next word, so each distinct word is merged once per task and
its pieces are copied to all its places. The agendas of many words are worked off side by side: each
round joins the pair on top of every agenda. What a task merges is checked against the
sentencepiece library, in one call per Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorwatch.llm.hashing import text_slices
from sectorwatch.llm.segments import SPACE, apart, marked_segments

MOST_KEPT_IDS, LONGEST_SHORT = 1 << 22, 64
SLICE_BYTES = 4 << 20
NEVER = np.int64(1 << 40)


class Merges:
    """Which neighbouring pieces join to which piece, and in what order."""

    def __init__(self, library: sentencepiece.SentencePieceProcessor) -> None:
        plain = (n for n in range(library.get_piece_size())
                 if not (library.is_control(n) or library.is_unknown(n) or library.is_unused(n) or library.is_byte(n)))
        self.pieces = {library.id_to_piece(n): n for n in plain}
        place = {score: k for k, score in enumerate(sorted({library.get_score(n) for n in self.pieces.values()}, reverse=True))}
        #: By the ids of two neighbours, left << 32 | right: order on the agenda and the id that they make.
        self.joins = {self.pieces[piece[:k]] << 32 | self.pieces[piece[k:]]: (place[library.get_score(n)], n)
                      for piece, n in self.pieces.items() for k in range(1, len(piece)) if piece[:k] in self.pieces and piece[k:] in self.pieces}
        self.pairs = np.array([*sorted(self.joins), 1 << 62], np.int64)
        self.order, self.made = (np.array([*(self.joins[p][k] for p in self.pairs[:-1].tolist()), NEVER], np.int64) for k in (0, 1))
        self.characters = np.arange(0x110000, dtype=np.int64) * -1 - 1  # outside of the vocabulary: below 0
        for piece, n in self.pieces.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = n

    def found(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place of each pair in pairs, or the last place."""
        pair = np.where((left >= 0) & (right >= 0), left << 32 | right, 0)
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, at, len(self.pairs) - 1)

    def one(self, parts: list[int]) -> list[int]:
        """The parts of one text, of any length, after all merges."""
        joins, end = self.joins, len(parts)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        agenda = [(joins[pair][0], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if (pair := a << 32 | b) in joins]
        heapify(agenda)
        while agenda:
            order, left = heappop(agenda)
            right = after[left]
            join = joins.get(parts[left] << 32 | parts[right]) if right < end else None
            if not join or join[0] != order:
                continue  # one of the two has been joined with another neighbour since
            piece = parts[left] = join[1]
            further = after[left] = after[right]
            parts[right], after[right] = None, end
            if further < end:
                before[further] = left
                if (pair := piece << 32 | parts[further]) in joins:
                    heappush(agenda, (joins[pair][0], left))
            if left and (pair := parts[before[left]] << 32 | piece) in joins:
                heappush(agenda, (joins[pair][0], before[left]))
        return [part for part in parts if part is not None]

    def many(self, parts: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(parts, owner) after all merges within each run of equal owner; the runs should be short."""
        done = []
        pair = self.found(parts[:-1], parts[1:])
        pair = np.append(np.where(owner[:-1] == owner[1:], pair, len(self.pairs) - 1), len(self.pairs) - 1)
        while len(parts):
            order = self.order[pair]
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.minimum.reduceat(order, starts)
            sizes = np.diff(np.append(starts, len(parts)))
            if (settled := best == NEVER).any():
                rest = np.repeat(~settled, sizes)
                done.append((parts[~rest], owner[~rest]))
                parts, owner, pair, order = parts[rest], owner[rest], pair[rest], order[rest]
                best, sizes = best[~settled], sizes[~settled]
            if not len(parts):
                break
            top = np.flatnonzero(order == np.repeat(best, sizes))
            top = top[np.append(True, owner[top[1:]] != owner[top[:-1]])]
            parts[top] = self.made[pair[top]]
            stay = np.ones(len(parts), bool)
            stay[top + 1] = False
            parts, owner, pair = parts[stay], owner[stay], pair[stay]
            top -= np.arange(len(top))  # each merge before took one place away
            for left in (top[top > 0] - 1, top[top < len(parts) - 1]):
                joined = self.found(parts[left], parts[left + 1])
                pair[left] = np.where(owner[left] == owner[left + 1], joined, len(self.pairs) - 1)
            if top[-1] == len(parts) - 1:
                pair[-1] = len(self.pairs) - 1
        parts, owner = (np.concatenate([x[k] for x in done]) if done else np.empty(0, np.int64) for k in (0, 1))
        order = np.argsort(owner, kind="stable")
        return parts[order], owner[order]


class Codec:
    """A model's merges, and the ids of the words merged so far."""

    def __init__(self, model: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes = np.array([n for n in range(self.library.get_piece_size()) if self.library.is_byte(n)], np.uint32)
        if len(self.bytes) != 256:
            raise ValueError("the vocabulary has no piece for every byte")
        self.merges = Merges(self.library)
        touching = {piece[k:k + 2] for piece in self.merges.pieces for k in range(len(piece) - 1)}
        self.touching = np.array(sorted(ord(a) << 32 | ord(b) for a, b in touching), np.int64)
        self.by_word = not any(a != SPACE and b == SPACE for a, b in touching)
        self.apart = apart(touching)
        inside = set("".join(touching))
        self.between = next(sign for sign in "\n\t\x01\x02" if sign not in inside and sign in self.library.normalize(f"a{sign}b"))
        self._forget()

    def _forget(self) -> None:
        self.words: dict[bytes, int] = {}
        self.ids, self.ends = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def merged(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, sizes) of some non-empty texts in which spaces are already marked."""
        characters = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.int64)
        ends = np.cumsum([len(text) for text in texts])
        # Where no piece holds both characters, nothing ever joins across, so each stretch has an agenda of its own.
        pair = characters[:-1] << 32 | characters[1:]
        cut = self.touching[np.minimum(np.searchsorted(self.touching, pair), len(self.touching) - 1)] != pair
        cut[ends[:-1] - 1] = True
        owner = np.concatenate([[0], np.cumsum(cut)])
        parts = self.merges.characters[characters]
        long = np.bincount(owner)[owner] > LONGEST_SHORT
        lasts = owner[ends - 1]
        parts, owner, rest, rest_owner = *self.merges.many(parts[~long], owner[~long]), parts[long], owner[long]
        if len(rest):
            starts = np.flatnonzero(np.append(True, rest_owner[1:] != rest_owner[:-1]))
            joined = [self.merges.one(own.tolist()) for own in np.split(rest, starts[1:])]
            parts = np.concatenate([parts, *joined])
            owner = np.concatenate([owner, np.repeat(rest_owner[starts], [len(own) for own in joined])])
            order = np.argsort(owner, kind="stable")
            parts, owner = parts[order], owner[order]
        parts, times = self._with_bytes(parts)
        return parts, np.diff(np.concatenate([[0], np.cumsum(times)[np.searchsorted(owner, lasts, "right") - 1]]))

    def _with_bytes(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, ids of each part): characters outside of the vocabulary as one id per byte."""
        times = np.ones(len(parts), np.int64)
        unknown, which = np.unique(parts[parts < 0], return_inverse=True)
        if not len(unknown):
            return parts.astype(np.uint32), times
        encoded = [chr(-n - 1).encode() for n in unknown.tolist()]
        times[parts < 0] = np.array([len(b) for b in encoded])[which]
        out = np.repeat(parts, times)
        out[out < 0] = self.bytes[np.frombuffer(b"".join([encoded[k] for k in which.tolist()]), np.uint8)]
        return out.astype(np.uint32), times

    def learnt(self, words: list[bytes]) -> np.ndarray:
        """Place of each word in ends; new words are merged, and checked against the library."""
        if len(self.ids) > MOST_KEPT_IDS:
            self._forget()
        if new := [word for word in words if word not in self.words]:
            ids, sizes = self.merged([word.decode() for word in new])
            self._check(new, ids, sizes)
            self.words.update(zip(new, range(len(self.words), len(self.words) + len(new))))
            self.ids = np.concatenate([self.ids, ids])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        return np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))

    def _check(self, words: list[bytes], ids: np.ndarray, sizes: np.ndarray) -> None:
        """Compares the ids of words with those that the library gives for all of them in one text."""
        found = np.array(self.library.encode(self.between + self.between.join(map(bytes.decode, words))))
        (mark, *edge), _ = self.merged([SPACE + self.between])
        own = np.insert(ids, np.repeat(np.cumsum(sizes) - sizes, len(edge)), edge * len(words))
        if not np.array_equal(found, np.append(mark, own)):
            raise ValueError("merging gives other pieces than the library; this vocabulary is not of the merge type")

    def encoded(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text, with those that begin and end it."""
        marked = pa.array(map(self.library.normalize, texts.to_pylist()), pa.string())
        if self.by_word:
            segments, bounds = marked_segments(marked, self.apart)
        else:
            segments = marked.filter(pa.compute.greater(pa.compute.binary_length(marked), 0)).cast(pa.binary())
            bounds = np.cumsum([0, *(text != "" for text in marked.to_pylist())])
        segments = segments.dictionary_encode()
        which = self.learnt(segments.dictionary.to_pylist())[segments.indices.to_numpy()]
        first, sizes = self.ends[which], self.ends[which + 1] - self.ends[which]
        ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        ids = self.ids[np.repeat(first - ends[:-1], sizes) + np.arange(ends[-1])]
        begin, end = np.array([[self.library.bos_id()], [self.library.eos_id()]], np.uint32)
        return [np.concatenate([begin, ids[a:b], end]) for a, b in zip(ends[bounds[:-1]].tolist(), ends[bounds[1:]].tolist())]


def _coded(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(model.value)
        for batch in batches:
            for first, texts in text_slices(batch["text"], SLICE_BYTES):
                ids = codec.encoded(texts)
                decoded = codec.library.decode([own.tolist() for own in ids], num_threads=1)
                yield pa.record_batch([batch["doc_id"].slice(first, len(texts)), pa.array([len(own) for own in ids], pa.int64()),
                                       pa.array([own.astype("<u4").tobytes() for own in ids], pa.binary()), pa.array(decoded, pa.string())],
                                      ["doc_id", "n_tokens", "ids", "decoded"])
    return run


def encoded_and_decoded(documents: DataFrame, model: bytes) -> DataFrame:
    """Per row: doc_id, n_tokens, ids (little-endian unsigned 32-bit) and decoded, the text that the ids stand for.

    model is the content of a sentencepiece model file with byte pieces. The ids include those that begin and
    end a text, so an empty or null text has two. Repeated rows each get a row; further columns are ignored.
    Memory grows with the longest text.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return rows.mapInArrow(_coded(documents.sparkSession.sparkContext.broadcast(model)), "doc_id long, n_tokens long, ids binary, decoded string")
