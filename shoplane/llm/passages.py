"""Shared steps of the two passage de-duplicators.

1. ``anchor_runs``: one scan lists the anchors of all windows of the passage length.
2. Runs are dealt by anchor.  Runs with the same text under all their windows
   settle each other at once; only runs that share an anchor but differ
   somewhere are looked at window by window (each de-duplicator's own part).
3. ``cut_passages``: the windows found are gathered by document and cut out.

A run is packed into one number: its first window, how many windows follow,
and how far into the first window its anchor lies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplane.llm.anchors import Anchors
from shoplane.llm.text_arrays import mix, signed, text_slices

Finder = Callable[[np.ndarray, np.ndarray], tuple[Anchors, np.ndarray, np.ndarray]]


def pack(first: np.ndarray, more: np.ndarray, lead: np.ndarray) -> np.ndarray:
    return first << 32 | more << 16 | lead


def unpack(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return place >> 32, place >> 16 & 0xFFFF, place & 0xFFFF


def anchor_runs(docs: DataFrame, find: Finder, once_per_document: bool = False) -> DataFrame:
    """Every run of windows in ``docs`` (doc, text): ``doc``, ``place``, ``anchor``, ``deal``, ``context``, ``copies``, ``mixed``.

    Runs are to be dealt by ``deal``, which keeps common texts and anchors from
    gathering in one place.  Within a slice of rows the earliest of equal runs
    stands for all, and ``copies`` counts them; the others have no copies and
    are dealt alone.  With ``once_per_document`` the others in the same document
    are left out.

    ``mixed`` marks runs whose anchor has several texts within the slice.  Two of
    these texts are dealt by the anchor, which tells all other slices so, and the
    rest by their text.  Equal runs may then be dealt apart, but only where the
    anchor's runs are compared window by window anyway.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                runs, anchor, context = find(data, offsets)
                if not len(runs.at):
                    continue
                place = pack(runs.first - runs.start, runs.last - runs.first, runs.at - runs.first)
                ids = batch.column(0).slice(first, end - first)
                age = pc.rank(ids, null_placement="at_start", tiebreaker="dense").to_numpy()[runs.document].astype(np.int64)
                order = np.lexsort((place, age, context))
                new = np.ones(len(order), bool)
                new[1:] = context[order][1:] != context[order][:-1]
                leader = np.repeat(order[new], np.diff(np.append(np.flatnonzero(new), len(order))))
                copies = np.zeros(len(order), np.int64)
                copies[order[new]] = np.diff(np.append(np.flatnonzero(new), len(order)))
                deal = np.where(copies > 0, anchor, mix(context + np.arange(1, len(order) + 1, dtype=np.uint64)))
                texts = order[new]
                texts = texts[np.argsort(anchor[texts], kind="stable")]
                change = anchor[texts][1:] != anchor[texts][:-1]
                lowest, highest = np.append(True, change), np.append(change, True)
                mixed = np.zeros(len(order), bool)
                mixed[texts] = ~(lowest & highest)
                between = texts[~lowest & ~highest]
                deal[between] = mix(context[between])
                rows = np.arange(len(order))
                if once_per_document:
                    rows = np.sort(order[new | (age[order] != age[leader])])
                columns = [ids.take(pa.array(runs.document[rows])), *(pa.array(c[rows]) for c in (place, signed(anchor), signed(deal), signed(context), copies, mixed))]
                yield pa.record_batch(columns, ["doc", "place", "anchor", "deal", "context", "copies", "mixed"])

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.select("doc", "text").mapInArrow(scan, f"doc {kind}, place bigint, anchor bigint, deal bigint, context bigint, copies bigint, mixed boolean")


def by_document(rows: DataFrame, *values: Column) -> DataFrame:
    """``doc`` and the list ``found`` of its rows; a list is never longer than its document."""
    return rows.groupBy("doc").agg(F.collect_list(F.struct(*values)).alias("found")).withColumnRenamed("doc", "of")


def with_found(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with each document's list ``found``, null where it has none."""
    return docs.join(found, docs["doc"].eqNullSafe(found["of"]), "left").drop("of")


def covered_units(n: int, begins: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Which of ``n`` units lie under a window that starts in one of the closed ranges."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, np.clip(begins, 0, n), 1)
    np.add.at(steps, np.clip(ends + length, 0, n), -1)
    return np.cumsum(steps[:-1]) > 0


def list_values(column: pa.Array, row: int, names: tuple[str, ...]) -> list[np.ndarray]:
    """The fields of a row's list of structs as arrays; empty ones for a null list."""
    entry = column[row]
    if not entry.is_valid:
        return [np.empty(0, np.int64) for _ in names]
    return [pc.cast(entry.values.field(name), pa.int64()).to_numpy(zero_copy_only=False) for name in names]


def runs_of(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of the stretches of true values."""
    edges = np.diff(np.concatenate([[0], mask.astype(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
