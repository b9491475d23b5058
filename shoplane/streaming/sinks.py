"""Durable, restartable stream output.

``land_stream`` writes every micro-batch with ``foreachBatch`` into its own
``_batch=<id>`` partition (optionally below other partition columns), using
dynamic partition overwrite.  A micro-batch that is re-run after a failure
or restart overwrites exactly its own output, so together with the query's
checkpoint (which records which offsets each batch covered) no row is lost
or repeated.  The same sink accepts append and update output modes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplane.sources.tables import read_written

BATCH_COL = "_batch"
ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # One limit for all state partitions of an executor, not one for each.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def write_batch(batch: DataFrame, batch_id: int, path: str, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch so that re-running it replaces exactly its own output."""
    keys = list(partition_by or [])
    if not keys:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH_COL}={batch_id}")
        return
    # Few files per key and batch; adaptive execution splits a hot key over several tasks.
    out = batch.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint")).hint("rebalance", *keys)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys, BATCH_COL)
        .parquet(path)
    )


@contextmanager
def state_partitions(spark: SparkSession, n: int | None, on_disk: bool = False) -> Iterator[None]:
    """Start stateful queries inside this block with ``n`` state partitions.

    A streaming query fixes its state partition count at its first start
    (from ``spark.sql.shuffle.partitions``) and keeps it in its checkpoint;
    the session setting is restored once the query has started.  ``None``
    means the cluster's default parallelism (one state partition per core).
    ``on_disk`` keeps the state in RocksDB instead of the executors' heap, for
    state that grows with the stream.
    """
    wanted = {"spark.sql.shuffle.partitions": str(n or spark.sparkContext.defaultParallelism)}
    if on_disk:
        wanted |= ON_DISK
    previous = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def to_folder(path: str, partition_by: list[str] | None = None) -> Callable[[DataFrame, int], None]:
    """A micro-batch writer landing each batch under ``path`` (see the module notes)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, path, partition_by)

    return write


def land_stream(
    stream: DataFrame,
    checkpoint: str,
    writer: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start a query handing every micro-batch to ``writer``; available-now trigger by default."""
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(writer)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def start_stream(
    stream: DataFrame,
    fmt: str = "console",
    output_mode: str = "append",
    checkpoint: str | None = None,
    trigger: dict | None = None,
    **options,
) -> StreamingQuery:
    """Start ``stream`` on any sink format (``console`` prints every row untruncated by default)."""
    writer = stream.writeStream.format(fmt).outputMode(output_mode)
    if fmt == "console":
        writer = writer.option("truncate", False)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    for key, val in options.items():
        writer = writer.option(key, val)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_landed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows landed under ``path`` (without the batch column); empty when nothing landed yet."""
    landed = read_written(spark, path)
    return spark.createDataFrame([], schema) if landed is None else landed.select(*[f.name for f in schema.fields])


def latest_per_key(spark: SparkSession, path: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """For an update-mode sink: each key's row from the latest micro-batch that emitted it."""
    landed = read_written(spark, path)
    if landed is None:
        return spark.createDataFrame([], schema)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = landed.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH_COL).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with an available-now trigger; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return query
