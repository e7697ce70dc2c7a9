"""Vectorised word and shingle hashes of whole text columns, for use inside tasks.

Words are runs of bytes other than ASCII white space; A-Z count as a-z. A word's hash is a
polynomial over its bytes, so all words of a column are hashed by a few numpy passes.
Hashes are 64 bits wide: two different words or shingles share one with odds of 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
SPACES = b" \t\n\v\f\r"


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_slices(texts: pa.Array, most_bytes: int = 8 << 20) -> Iterator[tuple[int, pa.Array]]:
    """(first row, slice) pairs that hold about most_bytes of text each, or one longer text."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, int(offsets[first]) + most_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, texts.slice(first, last - first)
        first = last


class WordHasher:
    """Hashes the words of Arrow string arrays; keeps its power tables between calls."""

    def __init__(self, separators: bytes = SPACES) -> None:
        codes = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
        codes[list(range(65, 91))] = codes[list(range(97, 123))]
        codes[list(separators)] = 0
        self.codes = codes
        self.space = codes == 0
        self._grow(BLOCK_BYTES)

    def _grow(self, size: int) -> None:
        with np.errstate(over="ignore"):
            inverse = np.uint64(pow(BASE, -1, 1 << 64))
            self.powers = np.concatenate([[np.uint64(1)], np.full(size, BASE, np.uint64)]).cumprod(dtype=np.uint64)
            self.inverses = np.concatenate([[np.uint64(1)], np.full(size, inverse, np.uint64)]).cumprod(dtype=np.uint64)

    def words(self, texts: pa.Array, stem: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(hash of each word in order, bounds): words bounds[i] to bounds[i+1] belong to text i.

        A null text has no words. With stem, only that many first bytes of a word count.
        """
        texts = texts.fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        if offsets[-1] == offsets[0]:
            return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
        data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        space = self.space[data]
        first = ~space
        first[1:] &= space[:-1]
        opens = offsets[:-1][offsets[:-1] < offsets[1:]]
        first[opens] = ~space[opens]
        starts = np.flatnonzero(first)
        if stem:
            hashes, inside = np.zeros(len(starts), np.uint64), np.ones(len(starts), bool)
            for k in range(stem):
                at = np.minimum(starts + k, len(data) - 1)
                inside &= (starts + k < len(data)) & ~space[at] & ((k == 0) | ~first[at])
                hashes += np.where(inside, self.codes[data[at]] * self.powers[k], np.uint64(0))
            return mix(hashes), np.searchsorted(starts, offsets)
        hashes = np.empty(len(starts), np.uint64)
        done = 0
        while done < len(starts):
            begin = starts[done]
            upto = max(done + 1, int(np.searchsorted(starts, begin + BLOCK_BYTES)))
            end = starts[upto] if upto < len(starts) else len(data)
            if end - begin > len(self.powers):
                upto = max(done + 1, upto - 1)
                end = starts[upto] if upto < len(starts) else len(data)
            if end - begin > len(self.powers):
                self._grow(int(end - begin))
            here = starts[done:upto] - begin
            values = self.codes[data[begin:end]]
            values *= self.powers[:end - begin]
            hashes[done:upto] = np.add.reduceat(values, here) * self.inverses[here]
            done = upto
        return mix(hashes), np.searchsorted(starts, offsets)


def sequences(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of width consecutive words, by its first word."""
    out = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        out += words[k:k + len(out)] * (mix(np.array([k + 1], np.uint64)) | np.uint64(1))
    return mix(out + np.uint64(width))


def shingle_sets(texts: pa.Array, hasher: WordHasher, width: int = 5) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingles; a shorter text has its whole word sequence as one."""
    words, bounds = hasher.words(texts)
    runs = sequences(words, width)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= width:
            yield np.unique(runs[a:b - width + 1])
        else:
            yield sequences(words[a:b], b - a) if b > a else np.empty(0, np.uint64)
