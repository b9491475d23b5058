"""Declared schemas and readers for the shop tables.

Tables are read with their declared schema, never inferred, so a batch job
and a streaming job over the same table see the same columns and types.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

EVENT_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("feed", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

SHOP_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]
)

EVENT_ATTRS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("doc", T.StringType()),
    ]
)

DATASET_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("record_count", T.LongType()),
    ]
)

SCHEMAS = {
    "event_lines": EVENT_LINES,
    "shop_events": SHOP_EVENTS,
    "event_attrs": EVENT_ATTRS,
    "dataset_files": DATASET_FILES,
}

EVENT_COLUMNS = [f.name for f in SHOP_EVENTS.fields]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema, if it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read table ``name`` as a stream of its files, with the declared schema.

    The table is ``<name>.parquet``, a file or a folder of part files, with any
    later ``<name>.<suffix>.parquet`` delivered beside it.  Each file is picked
    up once, by the next micro-batch after it arrives.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}{{,.*}}.parquet")


def stream_folder(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a landing folder as a stream, one or more files per micro-batch."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def read_written(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet data under ``path``; None if nothing has been written there yet."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
