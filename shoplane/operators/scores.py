"""Scores by rank: how a row's figure compares with those of all rows.

A window over the whole table would sort it in one task.  A score from 1 to
``k`` only depends on ``k - 1`` borders, the values at fixed places of the
sorted column.  These are found exactly: equal values are counted together,
the distinct ones are laid out in sorted ranges, and only the ranges that hold
a border are numbered.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplane.operators.numbering import sorted_layout


def values_at(df: DataFrame, value: Column, places: list[int], num_partitions: int | None = None) -> list:
    """The values at these places, from 1, of all non-null values in ascending order."""
    counted = df.groupBy(value.alias("_value")).agg(F.count(F.lit(1)).alias("_n")).where("_value is not null")
    laid = sorted_layout(counted, [F.col("_value")], num_partitions)
    # One row for each range.
    ranges = laid.groupBy("_pid").agg(F.sum("_n").alias("_rows")).orderBy("_pid").collect()
    ends = list(accumulate(r["_rows"] for r in ranges))
    found = [bisect_left(ends, place) for place in places]
    inside = [(ranges[i]["_pid"], place - (ends[i] - ranges[i]["_rows"])) for i, place in zip(found, places, strict=True)]
    upto = laid.where(F.col("_pid").isin([pid for pid, _ in inside])).withColumn("_upto", F.sum("_n").over(Window.partitionBy("_pid").orderBy("_value")))
    held = [F.max(F.when((F.col("_pid") == pid) & (F.col("_upto") >= at) & (F.col("_upto") - F.col("_n") < at), F.col("_value"))) for pid, at in inside]
    return list(upto.agg(*[h.alias(f"v{i}") for i, h in enumerate(held)]).first())


def rank_score(df: DataFrame, value: Column, rows: int, k: int = 5, num_partitions: int | None = None) -> Column:
    """A column with 1 + floor(k * b / rows), where b of the ``rows`` rows of ``df`` have a smaller ``value``."""
    if not rows:
        return F.lit(1)
    # b reaches place p as soon as the value at place p is smaller.
    borders = values_at(df, value, [-(-s * rows // k) for s in range(1, k)], num_partitions)
    return sum((F.when(value > F.lit(b), 1).otherwise(0) for b in borders), F.lit(1))
