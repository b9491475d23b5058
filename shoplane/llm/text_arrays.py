"""Vectorized views of text columns for Arrow-batched jobs.

A batch of texts is handled as one UTF-8 byte array plus the offsets of its
documents, in slices of bounded size, so memory does not depend on how many
rows Spark puts into an Arrow batch.  A single text is never cut.

Words are maximal runs of bytes other than space and the control characters
0x09 to 0x0D; in UTF-8 these bytes only ever stand for themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240131)).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


@lru_cache(maxsize=2)
def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _powers_upto(n: int, base: int) -> np.ndarray:
    return _powers(1 << max(12, int(n).bit_length()), base)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a fixed bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


class RangeHash:
    """64-bit hashes of any ranges of one array in constant time each.

    Equal ranges have equal hashes wherever they lie and whatever array they are in.
    """

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers_upto(len(values), _BASE)[: len(values)], out=self.sums[1:])
        self.inverse = _powers_upto(len(values), _INVERSE)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows: (first row, end row, bytes, document offsets).  Null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2] else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and the offset of each document's first word among them."""
    solid = np.zeros(len(data) + 1, bool)
    np.logical_not(_SPACE[data], out=solid[:-1])
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins[inner] = solid[inner]
    ends = np.zeros(len(data) + 1, bool)
    ends[1:] = solid[:-1] & ~solid[1:]
    ends[inner] = solid[inner - 1]
    starts = np.flatnonzero(begins[:-1])
    return starts, np.flatnonzero(ends), np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; ``lower`` folds A-Z first."""
    if lower:
        data = _LOWER[data]
    return RangeHash(_BYTE_VALUES[data]).of(starts, ends)


def byte_hash(data: np.ndarray) -> RangeHash:
    return RangeHash(_BYTE_VALUES[data])


def chained(values: np.ndarray, n: int) -> np.ndarray:
    """The hash of every ``n`` consecutive values, by the position of the first."""
    m = max(0, len(values) - n + 1)
    out = np.full(m, n, np.uint64)
    for i in range(n):
        out = mix(out * np.uint64(_BASE) + values[i : i + m])
    return out


def documents_of(offsets: np.ndarray) -> np.ndarray:
    """For each unit (word or byte), the index of its document in the slice."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest of every ``width`` consecutive values; the leftmost of equal ones.

    The upper 40 bits of the values decide, so equal stretches choose the same place anywhere.
    """
    n = len(values)
    if n < width:
        return np.empty(0, np.int64)
    if n >= 1 << 24:  # one very long text: positions no longer fit beside 40 bits
        half = n // 2
        left = sliding_argmin(values[: half + width - 1], width)
        return np.concatenate([left, sliding_argmin(values[half:], width) + half])
    keys = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    keys[:n] = (values >> np.uint64(24) << np.uint64(24)) | np.arange(n, dtype=np.uint64)
    blocks = keys.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    best = np.minimum(behind[: n - width + 1], ahead[width - 1 : n])
    return (best & np.uint64((1 << 24) - 1)).astype(np.int64)


def signed(h: np.ndarray) -> np.ndarray:
    return h.view(np.int64)
