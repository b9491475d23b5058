"""Line streams: one row per received text line, column ``value``.

Files in a folder are the default, because a file source can replay after a
failure; any other streaming format passes through with its options, so a
socket (``fmt="socket", host=..., port=...``) or a message bus reader works
the same way.  Decode the result with
:func:`shoplane.functions.wire.decode_lines`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def line_stream(spark: SparkSession, path: str | None = None, fmt: str = "text", **options) -> DataFrame:
    """A streaming DataFrame of text lines in column ``value``."""
    reader = spark.readStream.format(fmt)
    if fmt == "text":
        reader = reader.schema("value string")
    for key, val in options.items():
        reader = reader.option(key, val)
    df = reader.load(path) if path is not None else reader.load()
    return df if "value" in df.columns else df.withColumnRenamed(df.columns[0], "value")
