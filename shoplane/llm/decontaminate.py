"""Finding benchmark items inside documents with SimHash fingerprints.

A document is read through windows as long as the items, in words.  Windows
and items get 64-bit SimHash fingerprints of their word shingles.  A
fingerprint is split into one block more than the Hamming radius, so two
fingerprints within the radius agree in at least one block, and an index by
block finds them all.  Candidates are verified by the exact weighted Jaccard
similarity of their shingles, each weighted by how often it occurs.  A document
shorter than an item is one window, compared with every item that has enough of
its shingles.

Fingerprints are only made where a document shares a shingle with an item, and
only compared with the items that have one of the shingles there, since all
others have similarity 0.  So the work does not grow with the number of items.  Items are compared in blocks of
bounded size, one scan of the documents each, so a benchmark of any size fits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.llm.text_arrays import chained, mix, text_slices, word_hashes, words

BLOCK_BYTES = 4 << 20
RADIUS = 20

_MATCHES = pa.schema([("row", pa.int64()), ("item", pa.int64()), ("start", pa.int32()), ("n_words", pa.int32()), ("similarity", pa.float64())])


def fingerprints(grams: np.ndarray, width: int) -> np.ndarray:
    """SimHash of every ``width`` consecutive shingles."""
    bits = np.unpackbits(mix(grams).view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.zeros((len(grams) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, out=sums[1:])
    return np.packbits(2 * (sums[width:] - sums[:-width]) > width, axis=1).view(np.uint64).ravel()


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two bags of shingles."""
    values, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.bincount(index[: len(a)], minlength=len(values)), np.bincount(index[len(a) :], minlength=len(values))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


class ItemIndex:
    """Benchmark items by shingle, and their fingerprints."""

    def __init__(self, texts: list[str], shingle_words: int, radius: int):
        self.grams, self.sizes, self.n, self.radius = [], [], shingle_words, radius
        for _, _, data, offsets in text_slices(pa.array(texts, pa.large_string())):
            begins, ends, at = words(data, offsets)
            hashed = word_hashes(data, begins, ends, lower=True)
            for a, b in zip(at[:-1], at[1:], strict=True):
                self.sizes.append(b - a)
                self.grams.append(chained(hashed[a:b], min(shingle_words, b - a)) if b > a else np.empty(0, np.uint64))
        owner = np.repeat(np.arange(len(texts)), [len(g) for g in self.grams])
        every = np.concatenate([*self.grams, np.empty(0, np.uint64)])
        order = np.argsort(every, kind="stable")
        self.known, self.owner = every[order], owner[order]
        self.lengths, self.n_grams = np.array(self.sizes, np.int64), np.array([len(g) for g in self.grams], np.int64)
        #: Words in a shingle: fewer for items that are shorter.
        self.widths = sorted({min(shingle_words, s) for s in self.sizes if s})
        self.seen = np.zeros(1 << 20, bool)
        self.seen[every >> np.uint64(44)] = True
        cuts = np.linspace(0, 64, radius + 2).astype(int)
        self.blocks = [(np.uint64(a), np.uint64((1 << int(b - a)) - 1)) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        self.prints = np.array([fingerprints(g, len(g))[0] if len(g) else 0 for g in self.grams], np.uint64)

    def hits(self, grams: np.ndarray) -> np.ndarray:
        """Positions of the shingles that some item has."""
        maybe = np.flatnonzero(self.seen[grams >> np.uint64(44)])
        place = np.minimum(np.searchsorted(self.known, grams[maybe]), max(len(self.known) - 1, 0))
        return maybe[self.known[place] == grams[maybe]] if len(self.known) else maybe[:0]

    def sharing(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items that have some of these distinct shingles, and how many."""
        begin, end = np.searchsorted(self.known, grams, "left"), np.searchsorted(self.known, grams, "right")
        return np.unique(np.concatenate([self.owner[a:b] for a, b in zip(begin, end, strict=True)]), return_counts=True)

    def longer(self, grams: np.ndarray, n_words: int, threshold: float) -> np.ndarray:
        """Items of more than ``n_words`` words that share enough of these distinct shingles to be that similar."""
        items, shared = self.sharing(grams)
        return items[(self.lengths[items] > n_words) & (shared / self.n_grams[items] >= threshold)]

    def near(self, prints: np.ndarray, items: np.ndarray) -> set[tuple[int, int]]:
        """(window, item) pairs within the Hamming radius."""
        own, found = self.prints[items], set()
        for shift, mask in self.blocks:
            value, key = prints >> shift & mask, own >> shift & mask
            order = np.argsort(key, kind="stable")
            begin, count = np.searchsorted(key[order], value, "left"), np.searchsorted(key[order], value, "right")
            count -= begin
            window = np.repeat(np.arange(len(prints)), count)
            item = order[np.repeat(begin - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())]
            close = np.bitwise_count(prints[window] ^ own[item]) <= self.radius
            found.update(zip(window[close].tolist(), items[item[close]].tolist(), strict=True))
        return found

    def search(self, hashed: np.ndarray, threshold: float) -> Iterator[tuple[int, int, int, float]]:
        """(item, first word, words, similarity) of the best window for each item found in one document."""
        best: dict[int, tuple[float, int]] = {}
        for n in self.widths:
            grams = chained(hashed, n)
            hits = self.hits(grams)
            if not len(hits):
                continue
            if len(hashed) < self.lengths.max():
                for item in self.longer(np.unique(grams[hits]), len(hashed), threshold).tolist():
                    similarity = weighted_similarity(grams, self.grams[item])
                    if similarity >= threshold:
                        best[item] = similarity, 0
            sizes = np.unique(self.lengths[self.sharing(np.unique(grams[hits]))[0]])
            for size in sizes[(np.minimum(sizes, self.n) == n) & (sizes <= len(hashed))].tolist():
                width = size - n + 1
                # Windows that hold a hit, in stretches.
                steps = np.zeros(len(grams) + 2, np.int64)
                np.add.at(steps, np.maximum(hits - width + 1, 0), 1)
                np.add.at(steps, hits + 1, -1)
                inside = np.cumsum(steps)[: len(hashed) - size + 1] > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[0], inside.astype(np.int8), [0]])))
                for a, b in zip(edges[::2], edges[1::2], strict=True):
                    there = hits[np.searchsorted(hits, a) : np.searchsorted(hits, b + width - 1)]
                    items, _ = self.sharing(np.unique(grams[there]))
                    for window, item in self.near(fingerprints(grams[a : b + width - 1], width), items[self.lengths[items] == size]):
                        start = a + window
                        similarity = weighted_similarity(grams[start : start + width], self.grams[item])
                        if similarity >= threshold:
                            best[item] = max(best.get(item, (0.0, 0)), (similarity, -int(start)))
        for item, (similarity, start) in best.items():
            yield item, -start, min(int(self.sizes[item]), len(hashed)), similarity


def find_benchmark_items(
    df: DataFrame, benchmark: DataFrame, shingle_words: int = 5, threshold: float = 0.8, radius: int = RADIUS, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """Every document and benchmark item it contains, with the place of the best window.

    Returns the id column, the item's id, ``start`` (first word from 0),
    ``n_words`` and ``similarity``.  Words are compared without regard to the
    case of A-Z.  Of equally similar windows the first one is reported.  Null and
    empty texts and items match nothing.  Items given
    more than once are reported once for each different id.
    """
    docs = df.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    items = benchmark.where(F.col("text").isNotNull()).select(F.col(item_col).alias("item"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    item_type = items.schema["item"].dataType.simpleString()
    doc_type = docs.schema["doc"].dataType.simpleString()

    def scan(block: DataFrame) -> DataFrame:
        rows = block.toArrow()
        texts = rows["text"].to_pylist()

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(texts, shingle_words, radius)
            names = rows["item"].combine_chunks()
            for batch in batches:
                found = []
                for first, _, data, offsets in text_slices(batch.column(1)):
                    begins, ends, at = words(data, offsets)
                    hashed = word_hashes(data, begins, ends, lower=True)
                    hit = np.zeros(len(hashed) + 1, bool)
                    for n in index.widths:
                        hit[index.hits(chained(hashed, n))] = True
                    for d in np.unique(np.searchsorted(at, np.flatnonzero(hit), "right") - 1):
                        found += [(first + int(d), *m) for m in index.search(hashed[at[d] : at[d + 1]], threshold)]
                if found:
                    row, item, *rest = (pa.array(c, f.type) for c, f in zip(zip(*found, strict=True), _MATCHES, strict=True))
                    yield pa.record_batch([batch.column(0).take(row), names.take(item), *rest], ["doc", "item", "start", "n_words", "similarity"])

        return docs.mapInArrow(search, f"doc {doc_type}, item {item_type}, start int, n_words int, similarity double")

    parts = [scan(items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == b)) for b in range(blocks)]
    return reduce(DataFrame.unionByName, parts).withColumnsRenamed({"doc": id_col, "item": item_col})
