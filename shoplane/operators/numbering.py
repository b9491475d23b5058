"""Row numbering that never gathers the table into one partition.

``Window.orderBy(...)`` without ``partitionBy`` plans an ``Exchange
SinglePartition``: one task sorts and numbers every row.  Here the rows are
range-partitioned on the order keys instead, sorted within each range, and
stored once as Parquet in the shared work folder (range bounds are sampled,
so two evaluations of an unstored plan could disagree).  Each row's position in
its partition comes from ``monotonically_increasing_id`` (partition index in
the upper bits, position in the lower 33); per-partition counts give each
partition its offset.

With ``partition_by`` the same layout numbers rows within groups: a hot group
spans several range partitions, and its offset in each partition is the
number of its rows in earlier partitions.  The offset table has about one row
per (partition, group) pair, so the hot group adds only as many rows as the
partitions it spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplane.session import stage

_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def sorted_layout(
    df: DataFrame, keys: list[Column], num_partitions: int | None = None, presorted: bool = False
) -> DataFrame:
    """Rows range-partitioned and sorted on ``keys``, stored once, with ``_pid`` and ``_pos`` columns.

    ``presorted=True`` skips the range shuffle for input whose partitions are
    already ordered and non-overlapping on ``keys`` (such as ``spark.range``).
    """
    if presorted:
        laid = df.sortWithinPartitions(*keys)
    elif num_partitions:
        laid = df.repartitionByRange(num_partitions, *keys).sortWithinPartitions(*keys)
    else:
        # Without a count, adaptive execution merges neighbouring ranges up to its target size.
        laid = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    laid = laid.withColumn("_mid", F.monotonically_increasing_id())
    laid = laid.withColumn("_pid", F.shiftright("_mid", _POSITION_BITS)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit(_POSITION_MASK))
    )
    return stage(laid, "sorted_layout")


def sequence_numbers(
    df: DataFrame,
    order_by: list[Column],
    partition_by: list[str] | None = None,
    name: str = "rn",
    total_name: str | None = None,
    num_partitions: int | None = None,
    presorted: bool = False,
) -> DataFrame:
    """Dense numbers 1..n in ``order_by`` order, over the table or within each group.

    ``order_by`` must make the order total (end it with a unique key).
    ``total_name`` adds each group's row count.  The result keeps the input
    columns plus ``name`` (BIGINT) and, if asked, ``total_name`` (BIGINT).
    """
    groups = list(partition_by or [])
    keys = [F.col(g).asc() for g in groups] + list(order_by)
    laid = sorted_layout(df, keys, num_partitions, presorted)
    spark = df.sparkSession

    if not groups:
        # One row per partition: prefix sums on the driver are bounded by the partition count.
        counts = laid.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).orderBy("_pid").collect()
        offsets, running = [], 0
        for row in counts:
            offsets.append((row["_pid"], running))
            running += row["_n"]
        seg = spark.createDataFrame(offsets or [(0, 0)], "_pid bigint, _before bigint")
        out = laid.join(F.broadcast(seg), "_pid").withColumn(
            name, F.col("_before") + F.col("_pos") + F.lit(1)
        )
        if total_name:
            out = out.withColumn(total_name, F.lit(running).cast("bigint"))
        return out.drop("_mid", "_pid", "_pos", "_before")

    seg = laid.groupBy("_pid", *groups).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    seg = seg.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if total_name:
        seg = seg.withColumn(total_name, F.sum("_n").over(Window.partitionBy(*groups)))
    seg = seg.drop("_n")
    seg = seg.select(*[F.col(c).alias(f"_seg_{c}") if c in groups else F.col(c) for c in seg.columns])
    cond = [laid["_pid"] == seg["_pid"]] + [laid[g].eqNullSafe(seg[f"_seg_{g}"]) for g in groups]
    joined = laid.join(seg, cond).drop(seg["_pid"])
    out = joined.withColumn(name, F.col("_before") + F.col("_pos") - F.col("_first") + F.lit(1))
    return out.drop("_mid", "_pid", "_pos", "_first", "_before", *[f"_seg_{g}" for g in groups])


def with_unique_id(df: DataFrame, name: str = "row_uid") -> DataFrame:
    """A unique, partition-ordered 64-bit id per row, with gaps, and no shuffle."""
    return df.withColumn(name, F.monotonically_increasing_id())
