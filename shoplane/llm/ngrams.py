"""Hashed character n-gram features of whole texts, computed batch-wise with numpy.

A text becomes a dense vector of ``size`` bucket weights: counts of its byte
n-grams, damped by a square root and scaled to length one.  The vector covers
the whole text, however long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from shoplane.llm.text_arrays import documents_of, text_slices


def gram_vectors(data: np.ndarray, offsets: np.ndarray, grams: tuple[int, ...], bits: int) -> np.ndarray:
    """One row per document of a slice; n-grams never cross documents."""
    size, docs = 1 << bits, len(offsets) - 1
    owner = documents_of(offsets) * size
    counts = np.zeros(docs * size, np.float32)
    values = data.astype(np.uint32)
    for n in grams:
        m = len(data) - n + 1
        if m <= 0:
            continue
        code = np.full(m, n, np.uint32)
        for i in range(n):
            code = (code ^ values[i : i + m]) * np.uint32(0x01000193)
            code ^= code >> np.uint32(15)
        bucket = owner[:m] + (code * np.uint32(0x9E3779B1) >> np.uint32(32 - bits))
        whole = owner[:m] == owner[n - 1 :]
        counts += np.bincount(bucket[whole], minlength=len(counts))
    out = np.sqrt(counts.reshape(docs, size))
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def batch_vectors(texts: pa.Array, grams: tuple[int, ...], bits: int, limit: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, end row, vectors, bytes, offsets) over slices of a text column; at most 2,048 rows each."""
    for begin in range(0, len(texts), 2048):
        part = texts.slice(begin, 2048)
        for first, end, data, offsets in text_slices(part, limit):
            yield begin + first, begin + end, gram_vectors(data, offsets, grams, bits), data, offsets
