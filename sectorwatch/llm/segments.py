"""Cuts texts, as tokenizers with space marks write them, before each word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SPACE = "▁"
_MARK = SPACE.encode()


def apart(touching: set[str]) -> np.ndarray:
    """By first and second byte: whether both are ASCII characters that never touch inside a piece."""
    table = np.zeros((256, 256), bool)
    table[:128, :128] = [[chr(a) + chr(b) not in touching for b in range(128)] for a in range(128)]
    return table


def marked_segments(texts: pa.Array, cut: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """(segments, bounds): segments bounds[i] to bounds[i+1], in UTF-8, make up text i.

    A segment starts where a text starts, at each run of space marks, and between two bytes that
    cut, a table from apart, parts. Nothing is copied but offsets.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    low, high = int(offsets[0]), int(offsets[-1])
    if low == high:
        return pa.array([], pa.binary()), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[low:high]
    mark = np.zeros(len(data) + 3, bool)
    if len(data) > 2:
        mark[3:-2] = (data[:-2] == _MARK[0]) & (data[1:-1] == _MARK[1]) & (data[2:] == _MARK[2])
    starts = mark[3:] & ~mark[:-3]
    starts[1:] |= cut[data[:-1], data[1:]]
    starts[(offsets[:-1] - low)[offsets[:-1] < offsets[1:]]] = True
    starts = np.flatnonzero(starts)
    own = np.append(starts + low, high).astype(np.int32)
    return (pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(own), texts.buffers()[2]]),
            np.searchsorted(starts, offsets - low))
