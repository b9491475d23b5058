"""Partitioned writes of the landed events, layout audits and file-listing reports.

Jobs that write take an optional ``target`` folder; by default each run
writes a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.operators.curve import write_along_curve
from shoplane.operators.layout import audit_layout, bucket, compact, write_partitioned
from shoplane.session import use_utc, work_dir
from shoplane.sources.tables import EVENT_COLUMNS, load_table

BUCKETS = 20
ROWS_PER_FILE_CAP = 250_000
SMALL_FILE_MEAN_BYTES = 32 * 1024 * 1024
TARGET_FILE_BYTES = 128 * 1024 * 1024


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "shop_events")


def bucket_key(spark: SparkSession, data_dir: str, n: int = BUCKETS) -> DataFrame:
    """Each event id with its non-negative bucket ``pmod`` = event_id mod ``n``."""
    return _events(spark, data_dir).select("event_id", bucket("event_id", n).alias("pmod"))


BUCKET_KEY_SQL = "SELECT event_id, ((event_id % 20) + 20) % 20 AS pmod FROM shop_events"


def _read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*EVENT_COLUMNS, F.col("pmod").cast("bigint"))


def partitioned_event_write(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the events under one folder per id bucket as the rows lie; read them back."""
    path = target or work_dir(spark, "partitioned_event_write")
    e = _events(spark, data_dir).withColumn("pmod", bucket("event_id", BUCKETS))
    write_partitioned(e, path, ["pmod"])
    return _read_bucketed(spark, path)


def clustered_event_write(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the events under one folder per id bucket after clustering on it; read them back."""
    path = target or work_dir(spark, "clustered_event_write")
    e = _events(spark, data_dir).withColumn("pmod", bucket("event_id", BUCKETS))
    write_partitioned(e, path, ["pmod"], cluster="hash")
    return _read_bucketed(spark, path)


BUCKETED_EVENTS_SQL = "SELECT *, ((event_id % 20) + 20) % 20 AS pmod FROM shop_events"


def write_layout_audit(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Data files and rows per bucket folder of the clustered write."""
    path = target or work_dir(spark, "write_layout_audit")
    clustered_event_write(spark, data_dir, path)
    return audit_layout(spark, path, ["pmod"]).select(F.col("pmod").cast("bigint"), "data_files", "rows")


BUCKET_ROWS_ONE_FILE_SQL = """
SELECT ((event_id % 20) + 20) % 20 AS pmod, 1 AS data_files, count(*) AS rows FROM shop_events GROUP BY 1
"""


def daily_event_write(
    spark: SparkSession, data_dir: str, target: str | None = None, max_rows_per_file: int = ROWS_PER_FILE_CAP
) -> DataFrame:
    """Write the events under one folder per UTC event date, files capped at ``max_rows_per_file`` rows.

    The rebalance hint spreads a hot date over several tasks; the cap splits
    its output into several files.  Returns rows and data files per date.
    """
    use_utc(spark)
    path = target or work_dir(spark, "daily_event_write")
    e = _events(spark, data_dir).withColumn("event_date", F.to_date("ts"))
    write_partitioned(e, path, ["event_date"], cluster="rebalance", max_records_per_file=max_rows_per_file)
    return audit_layout(spark, path, ["event_date"]).select("event_date", "rows", "data_files")


def small_file_compaction(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Compact the many-files-per-bucket layout of the plain write into one file per bucket.

    The plain write is the first snapshot of the dataset, the compacted copy
    the second; returns data files and rows per bucket of the new snapshot.
    """
    root = target or work_dir(spark, "small_file_compaction")
    partitioned_event_write(spark, data_dir, f"{root}/snap_1")
    compact(spark, f"{root}/snap_1", f"{root}/snap_2", ["pmod"])
    return audit_layout(spark, f"{root}/snap_2", ["pmod"]).select(F.col("pmod").cast("bigint"), "data_files", "rows")


def _listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique listing entries split into dataset, partition folder and file name."""
    files = load_table(spark, data_dir, "dataset_files").dropDuplicates(["path"])
    rest = F.expr("substring(path, instr(path, concat(dataset, '/')) + length(dataset) + 1)")
    parts = F.split(rest, "/")
    folder = F.when(F.size(parts) > 1, F.get(parts, 0))
    keyed = folder.contains("=")
    return files.select(
        "dataset",
        F.when(keyed, F.substring_index(folder, "=", 1)).alias("partition_key"),
        F.when(keyed, F.substr(folder, F.instr(folder, "=") + F.lit(1))).alias("partition_value"),
        F.element_at(parts, -1).startswith("part-").alias("is_data"),
        "size_bytes",
        "record_count",
    )


def file_listing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data files, bytes and rows per partition folder of each dataset, markers apart."""
    data = F.col("is_data")
    return _listing(spark, data_dir).groupBy("dataset", "partition_key", "partition_value").agg(
        F.count_if(data).alias("data_files"),
        F.coalesce(F.sum(F.when(data, F.col("size_bytes"))), F.lit(0)).alias("data_bytes"),
        F.coalesce(F.sum(F.when(data, F.coalesce("record_count", F.lit(0)))), F.lit(0)).alias("data_rows"),
        F.count_if(~data).alias("other_files"),
    )


_LISTING_SQL = """
WITH files AS (SELECT DISTINCT ON (path) * FROM dataset_files),
split AS (
  SELECT dataset, size_bytes, record_count,
         string_split(substr(path, strpos(path, dataset || '/') + length(dataset) + 1), '/') AS parts
  FROM files),
named AS (
  SELECT dataset, size_bytes, record_count,
         CASE WHEN len(parts) > 1 THEN parts[1] END AS folder,
         starts_with(parts[len(parts)], 'part-') AS is_data
  FROM split)
SELECT dataset,
       CASE WHEN contains(folder, '=') THEN split_part(folder, '=', 1) END AS partition_key,
       CASE WHEN contains(folder, '=') THEN substr(folder, strpos(folder, '=') + 1) END AS partition_value,
       is_data, size_bytes, record_count
FROM named
"""

FILE_LISTING_REPORT_SQL = f"""
SELECT dataset, partition_key, partition_value,
       count(*) FILTER (WHERE is_data) AS data_files,
       COALESCE(sum(size_bytes) FILTER (WHERE is_data), 0) AS data_bytes,
       COALESCE(sum(COALESCE(record_count, 0)) FILTER (WHERE is_data), 0) AS data_rows,
       count(*) FILTER (WHERE NOT is_data) AS other_files
FROM ({_LISTING_SQL}) GROUP BY 1, 2, 3
"""


def small_file_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition folders with 2+ data files of mean size under 32 MiB, and a target file count."""
    folders = (
        _listing(spark, data_dir)
        .filter(F.col("is_data") & F.col("partition_key").isNotNull())
        .groupBy("dataset", "partition_value")
        .agg(F.count(F.lit(1)).alias("data_files"), F.sum("size_bytes").alias("data_bytes"))
    )
    small = (F.col("data_files") >= 2) & (F.col("data_bytes") < F.col("data_files") * F.lit(SMALL_FILE_MEAN_BYTES))
    target = F.greatest(F.lit(1), F.ceil(F.col("data_bytes") / F.lit(TARGET_FILE_BYTES))).cast("bigint")
    return folders.filter(small).withColumn("target_files", target)


SMALL_FILE_CANDIDATES_SQL = f"""
SELECT dataset, partition_value, count(*) AS data_files, sum(size_bytes) AS data_bytes,
       CAST(greatest(1, ceil(sum(size_bytes) / 134217728)) AS BIGINT) AS target_files
FROM ({_LISTING_SQL}) WHERE is_data AND partition_key IS NOT NULL
GROUP BY 1, 2
HAVING count(*) >= 2 AND sum(size_bytes) < count(*) * 33554432
"""


def snapshot_cleanup_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots that a newer complete one has replaced, with the files and bytes that deleting them frees.

    A snapshot is complete once it has a ``_SUCCESS`` marker.  Of each data set
    the complete one that finished last stays, and so do incomplete ones with
    files younger than it, which may still be in writing.
    """
    marker = F.col("path") == F.concat(F.lit("warehouse/"), "dataset", F.lit("/_SUCCESS"))
    snapshots = (
        load_table(spark, data_dir, "dataset_files")
        .dropDuplicates(["path"])
        .groupBy("dataset")
        .agg(
            F.max(F.when(marker, F.col("modified_at"))).alias("finished"),
            F.max("modified_at").alias("changed"),
            F.count(F.lit(1)).alias("files"),
            F.sum("size_bytes").alias("bytes"),
        )
        # All before the last slash; a name without one is a data set of its own.
        .withColumn("data", F.regexp_replace("dataset", "(?s)/[^/]*\\z", "/"))
    )
    done = F.when(F.col("finished").isNotNull(), F.struct("finished", "dataset"))
    kept = snapshots.groupBy("data").agg(F.max(done).alias("kept")).where("kept is not null")
    complete = F.col("finished").isNotNull()
    replaced = F.when(complete, F.col("dataset") != F.col("kept.dataset")).otherwise(F.col("changed") < F.col("kept.finished"))
    return snapshots.join(kept, "data").where(replaced).select("dataset", complete.alias("complete"), "files", "bytes")


SNAPSHOT_CLEANUP_PLAN_SQL = r"""
WITH snapshots AS (
  SELECT dataset, regexp_replace(dataset, '/[^/]*\z', '/') AS data, count(*) AS files, sum(size_bytes) AS bytes, max(modified_at) AS changed,
         max(modified_at) FILTER (WHERE path = 'warehouse/' || dataset || '/_SUCCESS') AS finished
  FROM (SELECT DISTINCT ON (path) * FROM dataset_files) GROUP BY dataset),
kept AS (SELECT DISTINCT ON (data) data, dataset, finished FROM snapshots WHERE finished IS NOT NULL ORDER BY data, finished DESC, dataset DESC)
SELECT s.dataset, s.finished IS NOT NULL AS complete, s.files, s.bytes::BIGINT AS bytes
FROM snapshots s JOIN kept k ON s.data = k.data AND s.dataset <> k.dataset
WHERE s.finished IS NOT NULL OR s.changed < k.finished
"""


def two_way_clustered_write(spark: SparkSession, data_dir: str, target: str | None = None, files: int = 64) -> DataFrame:
    """Write the events so that a search for one customer or one day reads few files; read them back with their ``file``."""
    use_utc(spark)
    path = target or work_dir(spark, "two_way_clustered_write")
    write_along_curve(_events(spark, data_dir), path, ["customer_id", "ts"], files)
    return spark.read.parquet(path).select(*EVENT_COLUMNS, F.col("_metadata.file_name").alias("file"))
