"""Removal of word passages that an earlier document already has, by common seeds.

Seeds are winnowed anchors: every window of ``length`` words picks one short
word sequence inside it.  Documents meet under equal seeds.  Where
all that the windows under a seed cover agrees, one digest settles the match;
where it differs, the hashes of these windows are compared one by one.  Neighbouring
matches merge into maximal repeats of at least ``length`` words.

A word goes if a window over it also starts in a document with a smaller id.
Windows never cross documents and are judged on the input.  Null and empty
texts, and texts shorter than a window, lose nothing.  A document without an
id loses nothing and is no source for others.  Ids should be unique: rows with
the same id lose what any of them would.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplane.llm.anchors import context_hash, find_anchors
from shoplane.llm.passages import anchor_runs, by_document, covered_units, list_values, runs_of, unpack, with_found
from shoplane.llm.text_arrays import RangeHash, chained, signed, text_slices, word_hashes, words
from shoplane.session import stage

SEED_WORDS = 4


def remove_repeated_passages(df: DataFrame, length: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column, ``n_words``, ``n_removed``, ``spans`` and ``kept_text`` of every row.

    ``spans`` lists the removed word ranges (``start``, ``end`` exclusive);
    ``kept_text`` joins the other words by one space.
    """
    seed = min(SEED_WORDS, length)
    docs = df.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))

    def seeds(data: np.ndarray, offsets: np.ndarray):
        begins, ends, first_words = words(data, offsets)
        hashed = word_hashes(data, begins, ends)
        grams = chained(hashed, seed)
        runs = find_anchors(grams, first_words, length, seed)
        return runs, grams[runs.at], context_hash(RangeHash(hashed).of(runs.first, runs.last + length), runs)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The hash of each single window that is still open."""
        for batch in batches:
            at, doc, hashes = [], [], []
            for first, end, data, offsets in text_slices(batch.column(1)):
                begins, ends, first_words = words(data, offsets)
                all_windows = chained(word_hashes(data, begins, ends), length)
                for row in range(first, end):
                    (place,) = list_values(batch.column(2), row, ("place",))
                    if len(place):
                        start, more, _ = unpack(place)
                        start = np.repeat(start - np.concatenate([[0], np.cumsum(more + 1)[:-1]]), more + 1) + np.arange((more + 1).sum())
                        start = start[start + length <= first_words[row - first + 1] - first_words[row - first]]
                        at.append(start)
                        doc.append(np.full(len(start), row))
                        hashes.append(all_windows[start + first_words[row - first]])
            if at:
                owner = batch.column(0).take(pa.array(np.concatenate(doc)))
                yield pa.record_batch([owner, pa.array(np.concatenate(at)), pa.array(signed(np.concatenate(hashes)))], ["doc", "at", "window"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                begins, ends, first_words = words(data, offsets)
                all_windows = chained(word_hashes(data, begins, ends), length)
                counts, removed, spans, kept = [], [], [], []
                for row in range(first, end):
                    a, b = first_words[row - first], first_words[row - first + 1]
                    found = covered_units(b - a, *list_values(batch.column(2), row, ("first", "last")), 1)
                    if found.any():  # one of equal windows stands for all in its document
                        own = all_windows[a : max(a, b - length + 1)]
                        at = np.flatnonzero(np.isin(own, own[found[: len(own)]]))
                        gone = covered_units(b - a, at, at, length)
                    else:
                        gone = found
                    counts.append(b - a)
                    removed.append(gone.sum())
                    spans.append([{"start": s, "end": e} for s, e in zip(*runs_of(gone), strict=True)])
                    left = np.flatnonzero(~gone) + a
                    kept.append(b" ".join([data[s:e].tobytes() for s, e in zip(begins[left], ends[left], strict=True)]).decode())
                columns = [batch.column(0).slice(first, end - first), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, span), pa.array(kept, pa.string())]
                yield pa.record_batch(columns, ["doc", "n_words", "n_removed", "spans", "kept_text"])

    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    kind = docs.schema["doc"].dataType.simpleString()

    # Runs dealt alike lie in one partition, so all three window functions share one shuffle.
    same_seed, same_text = Window.partitionBy("deal"), Window.partitionBy("deal", "context")
    dealt = anchor_runs(docs.where("doc is not null"), seeds, once_per_document=True).drop("anchor").repartition("deal")
    judged = dealt.select(
        "doc",
        "place",
        ((F.col("copies") == 0) | (F.col("doc") > F.min("doc").over(same_text))).alias("repeated"),
        (F.col("mixed") | (F.min("context").over(same_seed) < F.max("context").over(same_seed))).alias("differs"),
    )
    judged = stage(judged.where("repeated or differs"), "passage-runs")

    still_open = with_found(docs, by_document(judged.where("not repeated"), F.col("place")))
    single = stage(still_open.mapInArrow(windows, f"doc {kind}, at bigint, window bigint"), "passage-windows")
    # One row for each window that several documents have, joined back: a very common window is never gathered.
    owners = single.groupBy("window").agg(F.min("doc").alias("owner"), F.max("doc").alias("latest")).where("owner < latest")
    earlier = single.join(owners, "window").where("doc > owner")

    first = F.shiftright("place", 32)
    whole = judged.where("repeated").select("doc", first.alias("first"), (first + F.shiftright("place", 16).bitwiseAND(0xFFFF)).alias("last"))
    found = whole.unionByName(earlier.select("doc", F.col("at").alias("first"), F.col("at").alias("last")))
    out = with_found(docs, by_document(found, F.col("first"), F.col("last"))).mapInArrow(
        cut, f"doc {kind}, n_words bigint, n_removed bigint, spans array<struct<start: int, end: int>>, kept_text string"
    )
    return out.withColumnRenamed("doc", id_col)
