"""Texts of an Arrow batch as flat byte arrays, and vectorised hashing of their words.

Executor-side code of the text operators.  A batch's texts stay one contiguous UTF-8
buffer with row boundaries; words are (start, end) positions in it, and hashes of words
and of word windows are computed for the whole batch at once.  The functions are shipped
to the executors by value, so these need no installed copy of the package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Text handled at once: bounds the working memory of a task whatever the batch holds.
SLICE_BYTES = 4 << 20

# White space that separates words: space and the control characters 9 to 13.
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True

# A-Z to a-z, every other byte unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_KEEP = np.array([(1 << 8 * i) - 1 for i in range(9)], np.uint64)  # the first i bytes of a word


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with at most ``size`` bytes of text, or a single row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        row = 0
        while row < batch.num_rows:
            before = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(row, stop - row)
            row = stop


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, bounds): row i is bytes[bounds[i]:bounds[i + 1]]; eight zero bytes follow; null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    out = np.zeros(int(bounds[-1] - bounds[0]) + 8, np.uint8)
    if data is not None:
        out[:-8] = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
    return out, bounds - bounds[0]


def spans(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of True within each row: their starts, their ends, and each row's first run (one more than rows)."""
    n = len(inside)
    edge = np.zeros(n + 1, bool)
    edge[bounds] = True
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:n]
    ends[:-1] &= ~inside[1:] | edge[1:n]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, bounds)


def words(text: np.ndarray, bounds: np.ndarray, separator: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of non-separator bytes within each row, as :func:`spans` gives them."""
    return spans(~separator[text[:-8]], bounds)


def mix(h: np.ndarray, v) -> np.ndarray:
    h = (h ^ v) * _A
    h ^= h >> np.uint64(32)
    h *= _B
    h ^= h >> np.uint64(29)
    return h


def hash_spans(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, eight bytes a step."""
    loads = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
    length = ends - starts
    if len(starts) == 0:
        return np.zeros(0, np.uint64)
    h = mix(length.astype(np.uint64), loads[starts] & _KEEP[np.minimum(length, 8)])
    more, at = np.flatnonzero(length > 8), 8
    while len(more):
        h[more] = mix(h[more], loads[starts[more] + at] & _KEEP[np.minimum(length[more] - at, 8)])
        at += 8
        more = more[length[more] > at]
    return h


def hash_windows(h: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive hashes, built from windows of powers of two."""
    count = len(h) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out, done, span = None, 0, 1
    while True:
        if size & span:
            part = h[done : done + count]
            out = part if out is None else mix(out, part + _B)
            done += span
        if done == size:
            return out
        h = mix(h[:-span] * _B, h[span:])
        span *= 2


def whole_windows(first: np.ndarray, size: int) -> np.ndarray:
    """Positions at which ``size`` consecutive items of one row start; ``first`` as :func:`spans` gives it."""
    left = np.repeat(first[1:], np.diff(first)) - np.arange(first[-1])
    return np.flatnonzero(left >= size)


def covered(starts: np.ndarray, size: int | np.ndarray, total: int) -> np.ndarray:
    """Whether each of ``total`` positions lies in one of the windows [start, start + size)."""
    step = np.zeros(total + 1, np.int32)
    np.add.at(step, starts, 1)
    np.add.at(step, starts + size, -1)
    return np.cumsum(step[:-1]) > 0


def signed(h: np.ndarray) -> pa.Array:
    """Unsigned 64-bit hashes as the signed ones that Spark's long holds."""
    return pa.array(h.view(np.int64))


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each row's values; ``values`` may be flags."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]
