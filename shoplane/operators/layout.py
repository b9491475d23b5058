"""Partitioned Parquet datasets: bucket keys, writes, audits and compaction.

A plain ``partitionBy`` write lets every task write one file for every key
value it holds, so T tasks and K values give up to T*K files.  Clustering
first (a shuffle on the keys) leaves one file per value; a rebalance hint
lets adaptive execution split a hot value over several tasks instead of one;
``maxRecordsPerFile`` caps file size so a hot value splits into several
files.  Audits read a dataset back and count the distinct files each row
came from, which is distributed and ignores hidden, checksum and marker
files exactly as Spark's own reader does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def bucket(col: Column | str, n: int) -> Column:
    """Non-negative remainder of ``col`` divided by ``n`` (0..n-1, also for negative values)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.pmod(c, F.lit(n)).cast("bigint")


def write_partitioned(
    df: DataFrame,
    path: str,
    keys: list[str],
    cluster: str | None = None,
    num_partitions: int | None = None,
    max_records_per_file: int | None = None,
    mode: str = "overwrite",
    only_present_partitions: bool = False,
) -> None:
    """Write ``df`` as Parquet under one folder per value of ``keys``.

    ``cluster=None`` writes as the rows lie (one file per task and value).
    ``cluster="hash"`` shuffles on the keys first: one file per value.
    ``cluster="rebalance"`` shuffles on the keys but lets adaptive execution
    split skewed values and merge small ones: few files per value.
    ``only_present_partitions`` replaces only the folders present in ``df``
    (dynamic partition overwrite) instead of the whole dataset.
    """
    if cluster == "hash":
        df = df.repartition(num_partitions, *keys) if num_partitions else df.repartition(*keys)
    elif cluster == "rebalance":
        df = df.hint("rebalance", *keys)
    elif cluster is not None:
        raise ValueError("cluster must be None, 'hash' or 'rebalance'")
    writer = df.write.mode(mode).partitionBy(*keys)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if only_present_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def audit_layout(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Data files and rows per partition value of the dataset at ``path``."""
    ds = spark.read.parquet(path)
    return ds.groupBy(*keys).agg(
        F.count_distinct(F.col("_metadata.file_path")).alias("data_files"),
        F.count(F.lit(1)).alias("rows"),
    )


def compact(spark: SparkSession, source: str, target: str, keys: list[str]) -> None:
    """Rewrite the dataset at ``source`` into ``target`` with one file per partition value.

    The compacted copy is a new snapshot; readers switch to ``target`` and the
    old small files stop being part of the dataset.
    """
    write_partitioned(spark.read.parquet(source), target, keys, cluster="hash")
