"""Exact near-duplicate groups: a Jaccard join over word shingles in regions around pivots.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold; linked documents, directly or through others, form a group.

* Documents with equal sets are one point.
* Each document looks at its first shingles in hash order, enough that linked
  documents must share several.  The smallest document that has a shingle there
  is its pivot.  A document joins the regions of the pivots it shares most
  with, and further ones until too few shingles are left over to hide a link,
  so boundary documents are in several regions and every link lies within one.
* A region too large for one task may only have a template in common.  It is
  divided again: its documents now put the shingles that are rare within it
  first, and only those that still share some of their first ones stay together.
* Within a region, distances to a document are measured exactly.  Documents
  within the radius of a chosen pivot are linked to it and need no pivot of
  their own; the rest go on with new pivots.  By the triangle inequality, two
  covered documents of different groups can only link if each lies within
  twice the radius of the other's pivot, and exactly those are compared again.
* A region that is still too large, for so many documents are alike, is dealt into parts, which all also hold a
  few of its documents in common, so that the groups of the parts join up.
  What then lies outside the region's largest group is compared with every
  part, so no link between two parts is missed.

Groups are joined across regions by connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplane.llm.components import connected_components
from shoplane.llm.text_arrays import chained, mix, signed, text_slices, word_hashes, words
from shoplane.session import stage

#: One in so many shingles is looked at beyond the least number, to leave out regions that share little.
SPARE = 12

#: About so many documents of a divided region are held by all of its parts.
IN_COMMON = 64

#: A shingle is common in a region if so many of about ``IN_COMMON`` of its documents have it.
COMMON_HOLDERS = 3


def shingle_sets(column: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row and sorted distinct shingle hashes of each text; A-Z is lower-cased.

    Texts with fewer than ``n`` words have one shingle, their whole word sequence; those without words none.
    """
    for first, end, data, offsets in text_slices(column):
        begins, ends, first_words = words(data, offsets)
        hashed = word_hashes(data, begins, ends, lower=True)
        grams = chained(hashed, n)
        for row in range(first, end):
            a, b = first_words[row - first], first_words[row - first + 1]
            if b - a >= n:
                yield row, np.unique(grams[a : b - n + 1])
            else:
                yield row, chained(hashed[a:b], b - a) if b > a else np.empty(0, np.uint64)


class Region:
    """The shingle sets of a region's documents, indexed by shingle; the rarest shingles of a document come first."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sizes = np.array([len(s) for s in sets])
        self.percent = percent
        self.at = np.concatenate([[0], np.cumsum(self.sizes)])
        self.values, shingles, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        self.centrality = np.add.reduceat(holders[shingles], self.at[:-1]) / self.sizes
        self.shingles = shingles[np.lexsort((shingles, holders[shingles], owner))]
        self.holders = owner[np.argsort(shingles, kind="stable")]
        self.postings = np.concatenate([[0], np.cumsum(holders)])

    def common(self, i: int, first: int | None = None) -> np.ndarray:
        """How many of the ``first`` shingles of document ``i``, or of all, each document has."""
        return self.having(self.shingles[self.at[i] : self.at[i + 1]][:first])

    def having(self, mine: np.ndarray) -> np.ndarray:
        """How many of the shingles numbered ``mine`` each document has."""
        begin, count = self.postings[mine], self.postings[mine + 1] - self.postings[mine]
        flat = np.repeat(begin - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
        return np.bincount(self.holders[flat], minlength=len(self.sizes))

    def within(self, size: int, shared: np.ndarray, percent: int) -> np.ndarray:
        """Documents with a similarity of at least ``percent`` to a set of ``size`` shingles, given how many they share."""
        return np.flatnonzero(100 * shared >= percent * (self.sizes + size - shared))

    def linked(self, other: np.ndarray) -> np.ndarray:
        """Documents linked to a set from outside."""
        at = np.minimum(np.searchsorted(self.values, other), len(self.values) - 1)
        known = at[self.values[at] == other]
        if 100 * len(known) < self.percent * len(other):
            return np.empty(0, np.int64)
        return self.within(len(other), self.having(known), self.percent)

    def groups(self) -> np.ndarray:
        """The smallest index of each document's linked group."""
        m = len(self.sizes)
        root = np.arange(m)
        covered, compared = np.zeros(m, bool), np.zeros(m, bool)
        pivots: list[tuple[int, np.ndarray]] = []

        def compare(i: int) -> None:
            compared[i] = True
            # A linked document has one of the rarest shingles, which most documents share with none.
            rarest = int(self.sizes[i] + (-self.sizes[i] * self.percent // 100) + 1)
            if np.count_nonzero(self.common(i, rarest)) < 2:
                return
            shared = self.common(i)
            linked = self.within(self.sizes[i], shared, self.percent)
            old = np.unique(root[linked])
            if len(old) > 1:
                root[np.isin(root, old)] = old[0]
            covered[linked] = True
            if len(linked) > 1:
                # Twice the radius away: similarity at least 1 - 2 * (1 - threshold).
                pivots.append((i, self.within(self.sizes[i], shared, max(0, 2 * self.percent - 100))))

        # Central documents first: they cover most others, which then need no comparison of their own.
        for i in np.argsort(-self.centrality, kind="stable"):
            if not covered[i]:
                compare(i)
        for i, close in list(pivots):
            for j in close:
                if root[j] != root[i] and not compared[j]:
                    compare(j)
        return root


def near_duplicate_groups(
    df: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    part_documents: int = 1000,
    part_shingles: int = 1 << 21,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The id column, ``n_shingles`` and ``component_id`` of every row.

    ``component_id`` is the smallest id reachable by links, the row's own
    included.  Documents without words have no shingles and link to nothing.
    Ids should be unique and not null; a null id links to nothing.
    One task holds about ``part_documents`` documents or ``part_shingles``
    shingles of a region at a time; the result does not depend on either.
    """
    docs = df.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    kind = docs.schema["doc"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Size and digests of each set, and its first shingles in hash order."""
        for batch in batches:
            sizes, sums, mixed, heads = [], [], [], []
            for _, s in shingle_sets(batch.column(1), shingle_words):
                n = len(s)
                sizes.append(n)
                sums.append(int(signed(s.sum(keepdims=True, dtype=np.uint64))[0]))
                mixed.append(int(signed(mix(s).sum(keepdims=True, dtype=np.uint64))[0]))
                heads.append(signed(s[: n + (-n * percent // 100) + 1 + n // SPARE]))
            lengths = np.concatenate([[0], np.cumsum([len(h) for h in heads])])
            head = pa.LargeListArray.from_arrays(pa.array(lengths, pa.int64()), pa.array(np.concatenate([*heads, np.empty(0, np.int64)])))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()), pa.array(mixed, pa.int64()), head.cast(pa.list_(pa.int64()))]
            yield pa.record_batch(columns, ["doc", "n", "sum", "mixed", "head"])

    def region_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, s in shingle_sets(batch.column(1), shingle_words):
                places = batch.column(2)[row].values.flatten()
                owner = batch.column(0).take(pa.array(np.full(len(places[0]), row)))
                yield pa.record_batch([*places, owner, pa.array([s.tobytes()] * len(owner), pa.binary())], ["pivot", "part", "guest", "doc", "shingles"])

    def join_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links within each part."""

        def linked(ids: list, sets: list[bytes]) -> Iterator[pa.RecordBatch]:
            if len(ids) > 1:
                order = sorted(range(len(ids)), key=ids.__getitem__)
                root = Region([np.frombuffer(sets[i], np.uint64) for i in order], percent).groups()
                ends = [(ids[order[i]], ids[order[r]]) for i, r in enumerate(root) if r != i]
                if ends:
                    a, b = zip(*ends, strict=True)
                    yield pa.record_batch([pa.array(a, id_type), pa.array(b, id_type)], ["a", "b"])

        place, ids, sets = None, [], []
        for batch in batches:
            id_type = batch.schema.field("doc").type
            for pivot, part, _, doc, s in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (pivot, part) != place:
                    yield from linked(ids, sets)
                    place, ids, sets = (pivot, part), [], []
                ids.append(doc)
                sets.append(s)
        yield from linked(ids, sets)

    def join_guests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links between a part and its guests, which follow it one by one; ``doc`` is the group known so far."""
        place, groups, sets, region = None, [], [], None
        for batch in batches:
            id_type = batch.schema.field("doc").type
            links = set()
            for pivot, part, guest, group, s in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (pivot, part) != place:
                    place, groups, sets, region = (pivot, part), [], [], None
                if not guest:
                    groups.append(group)
                    sets.append(np.frombuffer(s, np.uint64))
                elif groups:
                    region = region or Region(sets, percent)
                    links |= {(group, groups[i]) for i in region.linked(np.frombuffer(s, np.uint64)) if groups[i] != group}
            if links:
                a, b = zip(*links, strict=True)
                yield pa.record_batch([pa.array(a, id_type), pa.array(b, id_type)], ["a", "b"])

    def common_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The shingles that several of a region's documents have; only some documents of each region arrive."""

        def shared(pivot, sets: list[bytes]) -> pa.RecordBatch:
            values, holders = np.unique(np.frombuffer(b"".join(sets), np.uint64), return_counts=True)
            return pa.record_batch([pa.array([pivot], pivot_type), pa.array([values[holders >= COMMON_HOLDERS].tobytes()])], ["pivot", "shingles"])

        place, sets = None, []
        for batch in batches:
            pivot_type = batch.schema.field("pivot").type
            for pivot, s in zip(batch.column("pivot").to_pylist(), batch.column("shingles").to_pylist(), strict=True):
                if pivot != place and sets:
                    yield shared(place, sets)
                    sets = []
                place = pivot
                sets.append(s)
        if sets:
            yield shared(place, sets)

    def rare_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The first shingles of each document when those that are common in its region, which come before it, go last."""
        place, common = None, np.empty(0, np.uint64)
        for batch in batches:
            rows, sizes, heads = [], [], []
            for i, (pivot, part, guest, _, s) in enumerate(zip(*(c.to_pylist() for c in batch.columns), strict=True)):
                if (pivot, part) != place:
                    place, common = (pivot, part), np.empty(0, np.uint64)
                s = np.frombuffer(s, np.uint64)
                if not guest:
                    common = s
                    continue
                n = len(s)
                s = s[np.argsort(np.isin(s, common), kind="stable")]
                rows.append(i)
                sizes.append(n)
                heads.append(signed(s[: n + (-n * percent // 100) + 1 + n // SPARE]))
            if rows:
                yield pa.record_batch([batch.column(0).take(pa.array(rows)), batch.column(3).take(pa.array(rows)), pa.array(sizes), pa.array(heads, pa.list_(pa.int64()))], ["pivot", "doc", "n", "head"])

    def sets_at(placed: DataFrame, name: str) -> DataFrame:
        """The shingle sets of documents ``of`` at each of their ``places``, under the id ``name``."""
        texts = docs.join(placed, F.col("doc") == F.col("of")).select(F.col(name).alias("doc"), "text", "places")
        return texts.mapInArrow(region_sets, f"pivot {kind}, part int, guest boolean, doc {kind}, shingles binary")

    def joined(placed: DataFrame, name: str, join) -> DataFrame:
        """Links found by ``join`` where documents ``of`` go to ``places`` under the id ``name``."""
        sets = sets_at(placed, name)
        return sets.repartition("pivot", "part").sortWithinPartitions("pivot", "part", "guest").mapInArrow(join, f"a {kind}, b {kind}")

    described = stage(docs.mapInArrow(describe, f"doc {kind}, n bigint, sum bigint, mixed bigint, head array<bigint>"), "shingle-heads")
    point = ["n", "sum", "mixed"]
    points = described.where("n > 0 and doc is not null").groupBy(*point).agg(F.min("doc").alias("point"))

    heads = described.select("doc", "n", "head").join(points.select("point"), F.col("doc") == F.col("point"), "left_semi")

    def regions_of(heads: DataFrame, holders: DataFrame) -> DataFrame:
        """The pivots whose regions the documents of ``heads`` (doc, n, head) join; ``holders`` may hold more documents."""
        # Extremes are combined map-side and joined back: the holders of a very common shingle never gather in one task.
        pivots = holders.select("doc", F.explode("head").alias("shingle")).groupBy("shingle").agg(F.min("doc").alias("pivot"), F.max("doc").alias("last"))
        pivots = pivots.where("pivot < last").select("shingle", "pivot")
        seen = heads.select("doc", "n", F.explode("head").alias("shingle")).join(pivots, "shingle")
        shared = seen.groupBy("doc", "pivot").agg(F.count(F.lit(1)).alias("c"), F.first("n").alias("n"))
        # Linked documents share more than n / SPARE head shingles; both may leave out just under half of that.
        most_first = Window.partitionBy("doc").orderBy(F.desc("c"), "pivot")
        left_over = F.sum("c").over(most_first.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        spare = F.col("n") * (0.99 * percent / (100 + percent) / SPARE)
        least = F.floor(F.col("n") * (0.99 * percent / 100 / SPARE)) + 1
        chosen = shared.withColumns({"left_over": left_over, "all": F.sum("c").over(Window.partitionBy("doc"))})
        return stage(chosen.where((F.col("left_over") > spare) & (F.col("all") >= least)).select("doc", "pivot", "n"), "regions")

    def places(numbers: Column, guest: bool) -> Column:
        return F.transform(numbers, lambda part: F.struct(F.col("pivot"), part.alias("part"), F.lit(guest).alias("guest")))

    def at_places(rows: DataFrame) -> DataFrame:
        return rows.groupBy(F.col("doc").alias("of")).agg(F.flatten(F.collect_list("places")).alias("places"))

    def divide(large: DataFrame) -> DataFrame:
        """New regions for the documents of ``large`` (doc, pivot, members), by the shingles that are rare in the old ones."""
        # Stored, these lists have a known size: Spark broadcasts short ones and spares the other texts the shuffle.
        deals = F.ceil(F.col("members") / part_documents).cast("int")
        some = large.where(F.pmod(F.xxhash64("doc"), "members") < IN_COMMON).select("doc", places(F.array(F.lit(0)), True).alias("places"))
        common = sets_at(stage(at_places(some), "region-samples"), "doc").repartition("pivot").sortWithinPartitions("pivot").mapInArrow(common_shingles, f"pivot {kind}, shingles binary")
        lists = large.select("pivot", deals.alias("deals")).distinct().join(common, "pivot")
        part = F.explode(F.sequence(F.lit(0), F.col("deals") - 1)).alias("part")
        lists = lists.select("pivot", part, F.lit(False).alias("guest"), F.lit(None).cast(kind).alias("doc"), "shingles")
        dealt = large.select("doc", places(F.array(F.pmod(F.xxhash64("doc", F.lit(2)), deals).cast("int")), True).alias("places"))
        both = sets_at(stage(at_places(dealt), "region-members"), "doc").unionByName(lists).repartition("pivot", "part").sortWithinPartitions("pivot", "part", "guest")
        heads = both.mapInArrow(rare_first, f"pivot {kind}, doc {kind}, n bigint, head array<bigint>")
        # A shingle only counts within its old region.
        heads = stage(heads.select("doc", "n", F.transform("head", lambda s: F.xxhash64("pivot", s)).alias("head")), "rare-heads")
        return regions_of(heads, heads)

    regions = regions_of(heads, described.where("doc is not null"))
    crowded = regions.groupBy("pivot").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > part_documents)
    crowded = stage(crowded, "large-regions")
    if not crowded.isEmpty():
        divided = divide(regions.join(crowded, "pivot"))
        regions = stage(regions.join(crowded, "pivot", "left_anti").unionByName(divided).distinct(), "regions")
    parts = F.ceil(F.greatest(F.col("members") / part_documents, F.col("shingles") / part_shingles)).cast("int")
    busy = regions.groupBy("pivot").agg(F.count(F.lit(1)).alias("members"), F.sum("n").alias("shingles")).where("members > 1")
    own = F.pmod(F.xxhash64("doc", F.lit(1)), "parts").cast("int").alias("own")
    common = (F.pmod(F.xxhash64("doc"), "members") < IN_COMMON).alias("common")
    members = regions.join(busy.withColumn("parts", parts), "pivot").select("doc", "pivot", "parts", own, common)

    every = F.sequence(F.lit(0), F.col("parts") - 1)
    held = members.select("doc", places(F.when(F.col("common"), every).otherwise(F.array("own")), False).alias("places"))
    # The list of documents in regions grows with the corpus: it is never broadcast.
    found = connected_components(joined(at_places(held).hint("merge"), "of", join_part))

    divided = members.where("parts > 1")
    if not divided.isEmpty():
        divided = divided.join(found, F.col("doc") == F.col("node"), "left").withColumn("group", F.coalesce("component", "doc"))
        divided = stage(divided.select("doc", "pivot", "parts", "own", "group"), "divided-regions")
        largest = divided.groupBy("pivot", "group").agg(F.count(F.lit(1)).alias("c")).groupBy("pivot").agg(F.max(F.struct("c", "group"))["group"].alias("largest"))
        outside = divided.join(largest, "pivot").where("group <> largest")
        visited = divided.join(outside.select("pivot").distinct(), "pivot", "left_semi").select("doc", "group", places(F.array("own"), False).alias("places"))
        visits = visited.unionByName(outside.select("doc", "group", places(every, True).alias("places")))
        visits = visits.groupBy(F.col("doc").alias("of"), "group").agg(F.flatten(F.collect_list("places")).alias("places"))
        between = joined(stage(visits, "region-visits"), "group", join_guests)
        found = connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(between))

    grouped = points.join(found, F.col("point") == F.col("node"), "left").select(*point, F.coalesce("component", "point").alias("component_id"))
    out = described.select("doc", *point).join(grouped, point, "left")
    return out.select(F.col("doc").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("doc").isNotNull(), F.coalesce("component_id", "doc")).alias("component_id"))
