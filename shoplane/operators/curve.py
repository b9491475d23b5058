"""A layout that serves searches by several columns at once.

Sorting by one column scatters all others over every file.  Here each column is
cut into ranges of about equal size, and the bits of the range numbers are dealt
in turn into one sort key (a Z-order curve).  Rows that are close in all columns
get keys close to each other, so every file covers a narrow part of each column,
and readers skip files by their smallest and largest values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 6


def range_bounds(df: DataFrame, column: str, ranges: int) -> list:
    """The upper bounds of about equally large ranges of ``column``; at most ``ranges``, without the last."""
    parts = df.select(column).where(F.col(column).isNotNull()).repartitionByRange(ranges, column)
    tops = parts.groupBy(F.spark_partition_id().alias("part")).agg(F.max(column).alias("top"))
    return [r["top"] for r in tops.orderBy("part").collect()][:-1]


def range_number(column: str, bounds: list) -> Column:
    """How many of the bounds lie below a value; 0 for null."""
    if not bounds:
        return F.lit(0)
    return F.coalesce(F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b < F.col(column))), F.lit(0))


def interleaved(numbers: list[Column]) -> Column:
    """One number from the bits of several, the highest bits first."""
    bits = [F.shiftleft(F.shiftright(n, bit).bitwiseAND(F.lit(1)).cast("bigint"), bit * len(numbers) + place) for bit in range(BITS) for place, n in enumerate(numbers)]
    return reduce(Column.bitwiseOR, bits)


def write_along_curve(df: DataFrame, path: str, columns: list[str], files: int) -> None:
    """Write ``df`` to ``path``, replacing what is there, in about ``files`` files that are each narrow in all ``columns``."""
    key = interleaved([range_number(c, range_bounds(df, c, 1 << BITS)) for c in columns])
    laid = df.withColumn("_curve", key).repartitionByRange(files, "_curve").sortWithinPartitions("_curve", *columns)
    laid.drop("_curve").write.mode("overwrite").parquet(path)
