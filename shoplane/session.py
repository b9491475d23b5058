"""Session-level helpers: UTC time, a shared work folder, reliable checkpoints.

Every job that writes intermediate data (snapshots, landed datasets, stream
checkpoints) writes below the folder the cluster names in
``spark.checkpoint.dir``.  On a cluster that folder must be shared storage
(HDFS, S3, ABFS ...), so a lost executor never takes a snapshot with it.
Only a local-mode session without that setting gets a private temporary
folder, which is what tests use.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_WORK_SUBDIR = "shoplane"


def use_utc(spark: SparkSession) -> SparkSession:
    """Evaluate dates, hours and wire timestamps in UTC, as the feed defines them."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or a directory already given to
    ``SparkContext.setCheckpointDir``).  When neither is set and the session
    runs in local mode, a fresh temporary folder is taken and registered; a
    cluster session without the setting is an error, because a machine-local
    folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "so snapshots and stream checkpoints survive executor loss"
            )
        configured = tempfile.mkdtemp(prefix="shoplane-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder for one run of job ``name``."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{_WORK_SUBDIR}/{name}-{uuid.uuid4().hex[:12]}"


def snapshot(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the reliable checkpoint folder and cut its lineage.

    Later reads see exactly the stored rows, even if an executor is lost or
    the source changes meanwhile.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared work folder and read it back.

    Like :func:`snapshot` it computes the rows once and cuts the lineage, but
    stores them compressed and column-wise, which matters for large tables.
    The staged copy does not keep ``df``'s partitioning, so callers carry any
    layout they need (partition index, position) as columns.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def publish(df: DataFrame, folder: str, **options) -> None:
    """Write ``df`` as Parquet so that ``folder`` appears whole or not at all; an existing one is kept as it is.

    The files are written beside it under a hidden name and moved at the end,
    so a job that is run again after a failure never shows a reader new files
    in place of those it has already read.
    """
    spark = df.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    hidden = spark._jvm.org.apache.hadoop.fs.Path(path.getParent(), f"_{path.getName()}-{uuid.uuid4().hex[:12]}")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        df.write.options(**options).parquet(hidden.toString())
        if not files.rename(hidden, path) and not files.exists(path):
            raise OSError(f"cannot move {hidden} to {path}")


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder; only for those that the caller has made itself."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def staged(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like :func:`stage`, for rows needed only inside the block: the stored copy is deleted at its end."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    try:
        df.write.parquet(path)
        yield spark.read.parquet(path)
    finally:
        delete_folder(spark, path)
