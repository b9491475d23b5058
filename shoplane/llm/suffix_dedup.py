"""Removal of long byte strings that occur more than once, by distributed suffix sorting.

A suffix array puts equal strings side by side.  The corpus is too large to
sort as one text, so it is first dealt into independent parts: every window of
``length`` bytes picks an anchor inside itself by content, and equal windows
pick equal anchors.  Text under anchors that occur once cannot repeat and is
left out; text that repeats with all its surroundings is settled by one digest.
The rest goes to the parts, a piece of text with a common middle to the same
part.  Each part sorts its suffixes with a difference cover (sorted triples,
recursion on their names, merge of the remaining suffixes) and compares the
first ``length`` bytes of neighbours.  An anchor with more text than one sort
takes, such as a passage that very many documents quote, is never gathered:
the hashes of its windows are counted where they arise and then combined.

A byte goes if a window over it also starts anywhere else, the same document
included; with ``keep_first`` the occurrence with the smallest id and place
stays.  Windows never cross documents and are judged on the input.  Null and
empty texts lose nothing.  Ids should be unique: rows with the same id lose
what any of them would.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplane.llm.anchors import context_hash, find_anchors
from shoplane.llm.passages import anchor_runs, by_document, covered_units, list_values, runs_of, unpack, with_found
from shoplane.llm.suffix_order import MAX_LENGTH, suffix_order
from shoplane.llm.text_arrays import byte_hash, mix, signed, text_slices
from shoplane.session import stage

SORT_BYTES = 1 << 19


def equal_windows(texts: list[bytes], starts: np.ndarray, length: int) -> np.ndarray:
    """A number for each start in the joined ``texts``: the same for windows of equal bytes."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    hashed = byte_hash(data)
    if len(data) > MAX_LENGTH:  # one group beyond what can be sorted at once
        return np.unique(hashed.of(starts, starts + length), return_inverse=True)[1]
    wanted = np.zeros(len(data), bool)
    wanted[starts] = True
    order = suffix_order(data)
    order = order[wanted[order]]
    prefix = hashed.of(order, order + length)
    label = np.empty(len(data), np.int64)
    label[order] = np.cumsum(np.concatenate([[0], prefix[1:] != prefix[:-1]]))
    return label[starts]


def _repeats(rows: list[tuple], length: int, keep_first: bool) -> Iterator[tuple]:
    """(doc, first, last) of the repeated windows among pieces (deal, doc, first, open, text)."""
    sizes = np.array([len(r[4]) for r in rows])
    counts = sizes - length + 1
    owner = np.repeat(np.arange(len(rows)), counts)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    label = equal_windows([r[4] for r in rows], inside + (np.cumsum(sizes) - sizes)[owner], length)
    if keep_first:
        order = sorted(range(len(rows)), key=lambda i: (rows[i][1] is not None, rows[i][1], rows[i][2]))
        age = np.empty(len(rows), np.int64)
        age[order] = np.arange(len(rows))
        place = age[owner] << 32 | inside
        earliest = np.full(label.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(earliest, label, place)
        hit = place > earliest[label]
    else:
        hit = np.bincount(label)[label] > 1
    hit &= np.array([r[3] for r in rows])[owner]
    begin = np.flatnonzero(hit & ~np.concatenate([[False], hit[:-1] & (owner[1:] == owner[:-1])]))
    end = np.flatnonzero(hit & ~np.concatenate([hit[1:] & (owner[1:] == owner[:-1]), [False]]))
    for a, b in zip(begin, end, strict=True):
        _, doc, first, _, _ = rows[owner[a]]
        yield doc, first + int(inside[a]), first + int(inside[b])


def remove_repeated_strings(
    df: DataFrame, length: int = 400, keep_first: bool = False, whole_characters: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The id column, ``n_bytes``, ``n_removed``, ``spans`` and ``kept`` (bytes) of every row.

    ``spans`` lists the maximal removed byte ranges (``start``, ``end`` exclusive).
    With ``whole_characters`` a character goes as soon as one of its bytes does, so ``kept`` stays valid UTF-8.
    """
    k = max(1, length // 2)
    block = max(1, (length - k + 1) // 4)
    docs = df.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    kind = docs.schema["doc"].dataType.simpleString()

    def anchors(data: np.ndarray, offsets: np.ndarray):
        hashed = byte_hash(data)
        at = np.arange(max(0, len(data) - k + 1))
        grams = hashed.of(at, at + k)
        runs = find_anchors(grams, offsets, length, k)
        return runs, grams[runs.at], context_hash(hashed.of(runs.first, runs.last + length), runs)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cut the open runs where blocks of windows end, counted from the anchor; all windows of a block share its middle."""
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                out, hashed = [], None
                for row in range(first, end):
                    place, anchor, judged = list_values(batch.column(2), row, ("place", "anchor", "open"))
                    if not len(place):
                        continue
                    hashed = hashed or byte_hash(data)
                    base, n = offsets[row - first], offsets[row - first + 1] - offsets[row - first]
                    for start, more, lead, a, o in zip(*unpack(place), anchor.view(np.uint64), judged, strict=True):
                        at, last = start + lead, start + more
                        if last + length > n:
                            continue
                        for b in range((lead - more) // block, lead // block + 1):
                            low, high = max(start, at - (b + 1) * block + 1), min(last, at - b * block)
                            middle = hashed.of(np.array([base + at - b * block]), np.array([base + at - (b + 1) * block + 1 + length]))
                            deal = mix(middle ^ mix(np.array([a + np.uint64(b)], np.uint64)))
                            out.append((row, int(signed(deal)[0]), int(low), bool(o), data[base + low : base + high + length].tobytes()))
                if out:
                    rows, deals, lows, opens, texts = zip(*out, strict=True)
                    yield pa.record_batch([pa.array(deals), batch.column(0).take(pa.array(rows)), pa.array(lows, pa.int64()), pa.array(opens), pa.array(texts, pa.binary())], ["deal", "doc", "first", "open", "piece"])

    def single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The hash of each window of the crowded runs; the anchor is part of it, since only runs of one anchor are compared."""
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                hashed = byte_hash(data)
                for row in range(first, end):
                    place, anchor, judged = list_values(batch.column(2), row, ("place", "anchor", "open"))
                    base, n = offsets[row - first], offsets[row - first + 1] - offsets[row - first]
                    start, more, _ = unpack(place)
                    fits = np.flatnonzero(start + more + length <= n)
                    if not len(fits):
                        continue
                    counts = more[fits] + 1
                    run = np.repeat(fits, counts)
                    at = start[run] + np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
                    window = mix(hashed.of(base + at, base + at + length) ^ mix(anchor.view(np.uint64)[run]))
                    owner = batch.column(0).take(pa.array(np.full(len(run), row)))
                    yield pa.record_batch([owner, pa.array(at), pa.array(signed(window)), pa.array(judged[run] > 0)], ["doc", "at", "window", "open"])

    def sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Groups of pieces arrive one after the other; whole groups are sorted together, a bounded number of bytes at a time."""

        def solved(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
            if found := list(_repeats(rows, length, keep_first)) if rows else []:
                yield pa.RecordBatch.from_pylist([dict(zip(("doc", "first", "last"), f, strict=True)) for f in found], out_schema)

        ready: list[tuple] = []
        group: list[tuple] = []
        held = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if group and group[0][0] != row[0]:
                    if len(group) > 1:
                        size = sum(len(r[4]) for r in group)
                        if held + size > SORT_BYTES:
                            yield from solved(ready)
                            ready, held = [], 0
                        ready, held = ready + group, held + size
                    group = []
                group.append(row)
        if len(group) > 1:
            if held + sum(len(r[4]) for r in group) > MAX_LENGTH:
                yield from solved(ready)
                ready = []
            ready = ready + group
        yield from solved(ready)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                removed, spans, kept = [], [], []
                for row in range(first, end):
                    text = data[offsets[row - first] : offsets[row - first + 1]]
                    gone = covered_units(len(text), *list_values(batch.column(2), row, ("first", "last")), length)
                    if whole_characters and gone.any():
                        character = np.cumsum((text & 0xC0) != 0x80)
                        gone = (np.bincount(character, gone) > 0)[character]
                    removed.append(gone.sum())
                    spans.append([{"start": s, "end": e} for s, e in zip(*runs_of(gone), strict=True)])
                    kept.append(text[~gone].tobytes())
                columns = [batch.column(0).slice(first, end - first), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary())]
                yield pa.record_batch(columns, ["doc", "n_bytes", "n_removed", "spans", "kept"])

    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    out_schema = pa.schema([("doc", _arrow_type(docs)), ("first", pa.int64()), ("last", pa.int64())])

    # Runs dealt alike lie in one partition, so all window functions share one shuffle.
    same_deal, same_text = Window.partitionBy("deal"), Window.partitionBy("deal", "context")
    here = F.struct("doc", "place")
    first_of_text = (F.col("copies") > 0) & (here == F.min(here).over(same_text))
    alone = first_of_text if keep_first else F.sum("copies").over(same_text) == 1
    judged = anchor_runs(docs, anchors).repartition("deal").select(
        "doc",
        "place",
        "anchor",
        alone.alias("open"),
        first_of_text.alias("source"),
        (F.col("mixed") | (F.min("context").over(same_deal) < F.max("context").over(same_deal))).alias("differs"),
    )
    judged = stage(judged.where("not open or differs"), "string-runs")

    unsettled = judged.where("differs and (open or source)")
    # Each run sends at most one piece to a part.
    crowded = unsettled.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") * (length + block) > MAX_LENGTH)
    run = F.col("place"), F.col("anchor"), F.col("open")
    dealt = with_found(docs, by_document(unsettled.join(crowded, "anchor", "left_anti"), *run)).mapInArrow(
        pieces, f"deal bigint, doc {kind}, first bigint, open boolean, piece binary"
    )
    sorted_parts = dealt.repartition("deal").sortWithinPartitions("deal").mapInArrow(sort_suffixes, f"doc {kind}, first bigint, last bigint")

    single = with_found(docs, by_document(unsettled.join(crowded, "anchor", "left_semi"), *run)).where("found is not null").mapInArrow(
        single_windows, f"doc {kind}, at bigint, window bigint, open boolean"
    )
    here = F.struct("doc", "at")
    known = single.groupBy("window").agg(F.count("*").alias("n"), *([F.min(here).alias("earliest")] if keep_first else [])).where("n > 1")
    common = single.where("open").join(known, "window").where(here > F.col("earliest") if keep_first else F.lit(True))
    common = common.select("doc", F.col("at").alias("first"), F.col("at").alias("last"))

    first = F.shiftright("place", 32)
    settled = judged.where("not open").select("doc", first.alias("first"), (first + F.shiftright("place", 16).bitwiseAND(0xFFFF)).alias("last"))
    found = by_document(settled.unionByName(sorted_parts).unionByName(common), F.col("first"), F.col("last"))
    out = with_found(docs, found).mapInArrow(cut, f"doc {kind}, n_bytes bigint, n_removed bigint, spans array<struct<start: int, end: int>>, kept binary")
    return out.withColumnRenamed("doc", id_col)


def _arrow_type(docs: DataFrame) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(docs.schema["doc"].dataType)
