"""Keyed upserts into a Parquet table, idempotent under re-runs and redeliveries.

The table is stored partitioned by ``_bucket`` = a hash of the key modulo a
fixed bucket count.  A merge reads only the buckets its batch touches
(dynamic partition pruning on a semi-join with the batch's buckets), picks
one winner per key among old and new rows with an algebraic aggregate,
stages the result as Parquet when the table already exists (cutting the plan's
dependency on the files about to be replaced) and overwrites exactly those
bucket folders.  A bucket is written by one task, or by several where it is
larger than the size adaptive execution aims at, so a first batch of any size
is written in parallel.  Untouched buckets keep their files.  Since the winner is a max or min over a total order, the
result does not depend on batch order or on applying a batch twice.

One writer per table at a time is assumed.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.session import staged
from shoplane.sources.tables import read_written

BUCKET_COL = "_bucket"


def key_bucket(keys: list[str], buckets: int) -> Column:
    """The key's bucket and the number of buckets, for example ``5-of-64``."""
    return F.concat(F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("string"), F.lit(f"-of-{buckets}"))


def merge_into(
    spark: SparkSession,
    updates: DataFrame,
    target: str,
    keys: list[str],
    winner: Column,
    buckets: int = 64,
    derive: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Merge ``updates`` into the keyed table at ``target``, one row per key.

    ``winner`` is an aggregate over a key's rows returning a struct whose
    fields are the table's non-key columns (for example ``max(struct(...))``).
    ``buckets`` counts for a new table; an existing one keeps its own number.
    ``derive`` adds columns to, or filters, the merged rows before they are written.
    """
    columns = updates.columns
    existing = read_written(spark, target)
    known = existing.select(BUCKET_COL).first() if existing is not None else None
    if known:
        buckets = int(known[0].rpartition("-")[2])
    batch = updates.withColumn(BUCKET_COL, key_bucket(keys, buckets))
    if existing is not None:
        touched = batch.select(BUCKET_COL).distinct()
        old = existing.join(F.broadcast(touched), BUCKET_COL, "left_semi").select(*columns, BUCKET_COL)
        batch = old.unionByName(batch)
    merged = batch.groupBy(BUCKET_COL, *keys).agg(winner.alias("_w")).select(BUCKET_COL, *keys, "_w.*")
    merged = merged.select(*columns, BUCKET_COL)
    if derive:
        merged = derive(merged)
    with ExitStack() as until_written:
        if existing is not None:
            # The plan reads files that the write below replaces: store the result first.
            merged = until_written.enter_context(staged(merged, "merge"))
        (
            merged.hint("rebalance", BUCKET_COL)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BUCKET_COL)
            .parquet(target)
        )


def read_merged(spark: SparkSession, target: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(target).select(*columns)
