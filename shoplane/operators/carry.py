"""Facts about the row before, in groups of any size.

A window over a group puts the whole group into one task.  Here the rows are
range-partitioned on group and time, so a large group lies in several
partitions; each of them is worked on by itself, and only what its neighbours
need is carried over the border.  Of all groups only those that cross a border
take part in that, at most one for each partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplane.operators.numbering import sorted_layout


def sessions(df: DataFrame, key: str, ts: str, gap_seconds: float, sums: dict[str, F.Column], num_partitions: int | None = None) -> DataFrame:
    """Runs of each key's rows in which no two neighbours lie more than the gap apart.

    One row per run: the key, ``session_start``, ``session_end``, ``events``
    (number of rows) and each of ``sums`` added up.  Rows without a time are left
    out; null keys form one group.
    """
    gap = int(gap_seconds * 1_000_000)
    totals = {"events": F.lit(1).cast("bigint")} | sums
    rows = df.where(F.col(ts).isNotNull()).select(F.col(key).alias("_key"), F.unix_micros(ts).alias("_start"), *(c.alias(n) for n, c in totals.items()))
    laid = sorted_layout(rows, [F.col("_key").asc(), F.col("_start").asc()], num_partitions).withColumn("_end", F.col("_start"))

    def joined(parts: DataFrame, within: list[str]) -> DataFrame:
        """Join neighbours that are close enough; ``within`` says what lies in one piece."""
        order = Window.partitionBy(*within).orderBy("_start", "_end")
        starts = F.coalesce(F.col("_start") - F.lag("_end").over(order) > gap, F.lit(True)).cast("int")
        numbered = parts.withColumn("_new", starts).withColumn("_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        sizes = [F.sum(n).alias(n) for n in totals]
        return numbered.groupBy(*within, "_run").agg(F.min("_start").alias("_start"), F.max("_end").alias("_end"), *sizes)

    pieces = joined(laid, ["_pid", "_key"])
    # The first and last run of a group in a partition may go on in the next one.
    piece = Window.partitionBy("_pid", "_key")
    pieces = pieces.withColumn("_border", (F.col("_run") == 1) | (F.col("_run") == F.max("_run").over(piece)))
    columns = ["_key", "_start", "_end", *totals]
    whole = pieces.where(~F.col("_border")).select(*columns).unionByName(joined(pieces.where("_border").select(*columns), ["_key"]).select(*columns))
    return whole.select(F.col("_key").alias(key), F.timestamp_micros("_start").alias("session_start"), F.timestamp_micros("_end").alias("session_end"), *totals)


def with_latest_before(df: DataFrame, key: str, ts: str, tie: str, values: dict[str, str], num_partitions: int | None = None) -> DataFrame:
    """Every row of ``df`` with values of the latest row before it that has the same key.

    ``values`` names the new columns and the columns that they take.  Before
    means an earlier time: rows of equal time do not see each other, and of
    several equally late rows the one with the greatest ``tie`` counts.  Rows
    without a time see none and are not seen.
    """
    taken = F.struct(F.col("_at"), F.col(tie).alias("_tie"), *(F.col(c).alias(n) for n, c in values.items()))
    timed = df.where(F.col(ts).isNotNull()).withColumn("_at", F.unix_micros(ts))
    laid = sorted_layout(timed, [F.col(key).asc(), F.col("_at").asc()], num_partitions)
    earlier = Window.partitionBy("_pid", key).orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    seen = laid.withColumn("_seen", F.max(taken).over(earlier))

    latest = laid.groupBy("_pid", key).agg(F.max(taken).alias("_latest"))
    before = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # Only groups that cross a border have something to carry: fewer rows than there are partitions.
    carried = latest.withColumn("_carried", F.max("_latest").over(before)).where("_carried is not null")
    carried = carried.select(F.col("_pid").alias("_to"), F.col(key).alias("_of"), "_carried")
    out = seen.join(F.broadcast(carried), (F.col("_pid") == F.col("_to")) & F.col(key).eqNullSafe(F.col("_of")), "left")
    found = F.coalesce("_seen", "_carried")
    out = out.select(*df.columns, *(found[n].alias(n) for n in values))
    untimed = df.where(F.col(ts).isNull()).select("*", *(F.lit(None).cast(df.schema[c].dataType).alias(n) for n, c in values.items()))
    return out.unionByName(untimed)
