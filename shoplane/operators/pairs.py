"""The pairs of items that most groups have in common, found exactly.

A pair cannot be in more groups than its rarer item.  So the pairs of the most
frequent items are counted first; the count of the last pair that would make
the list then rules out every item in fewer groups, and with them nearly all
pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.session import stage

#: Items whose pairs are counted first.
FIRST_ITEMS = 300
#: Items of one group that a task pairs with all others of the group.
SHARE = 500


def _pair_counts(members: DataFrame) -> DataFrame:
    """Groups for each pair of items; ``members`` has one row per group and item.

    A group with very many items is dealt over tasks: each holds all its items, but only a share of the first ones.
    """
    shares = members.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / SHARE).cast("int").alias("shares")).where("shares > 1")
    sized = members.join(shares, "group", "left").withColumn("shares", F.coalesce("shares", F.lit(1)))
    first = sized.select("group", F.pmod(F.xxhash64("item"), "shares").cast("int").alias("share"), F.col("item").alias("a"))
    second = sized.select("group", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), F.col("item").alias("b"))
    # Both sides grow with the table, whatever their estimated size.
    both = first.hint("merge").join(second, ["group", "share"]).where("a < b")
    return both.groupBy("a", "b").agg(F.count(F.lit(1)).alias("groups"))


def top_pairs(df: DataFrame, group: str, item: str, k: int) -> DataFrame:
    """The ``k`` pairs of items found together in most groups, with how often chance would have it.

    Columns: ``a`` and ``b`` (the items, ``a`` first in code-point order),
    ``groups``, and ``lift`` = groups * all groups / (groups with a * groups
    with b).  Equal counts are ordered by ``a``, then ``b``.  Repeated rows count
    once; a null item pairs with nothing, and null groups are left out.
    """
    members = df.select(F.col(group).alias("group"), F.col(item).alias("item")).where("group is not null")
    members = stage(members.distinct(), "pair-members")
    n = members.select("group").distinct().count()
    items = members.where("item is not null").groupBy("item").agg(F.count(F.lit(1)).alias("size"))

    def among(chosen: DataFrame) -> DataFrame:
        return _pair_counts(members.join(chosen.select("item"), "item", "left_semi"))

    frequent = items.orderBy(F.desc("size"), "item").limit(FIRST_ITEMS)
    best = among(frequent).orderBy(F.desc("groups")).limit(k).agg(F.count(F.lit(1)).alias("pairs"), F.min("groups").alias("least")).first()
    least = best["least"] if best["pairs"] == k else 1
    top = among(items.where(F.col("size") >= least)).orderBy(F.desc("groups"), "a", "b").limit(k)
    sizes = [items.select(F.col("item").alias(c), F.col("size").alias(f"with_{c}")) for c in ("a", "b")]
    found = top.join(sizes[0], "a").join(sizes[1], "b")
    return found.select("a", "b", "groups", (F.col("groups") * F.lit(float(n)) / (F.col("with_a").cast("double") * F.col("with_b"))).alias("lift"))
