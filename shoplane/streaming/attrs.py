"""Streaming parse of the attribute documents, with the batch job's schema and mismatch rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shoplane.functions.json_fields import parse_json
from shoplane.plans.attrs import ATTR_SCHEMA
from shoplane.session import work_dir
from shoplane.sources.tables import stream_table
from shoplane.streaming.sinks import land_stream, read_landed, run, to_folder

PARSED_SCHEMA = T.StructType(
    [T.StructField("event_id", T.LongType()), T.StructField("sent_at", T.TimestampType())] + list(ATTR_SCHEMA.fields)
)


def stream_attr_parse(spark: SparkSession, data_dir: str, target: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Parse streamed attribute documents and append the fields to a durable folder."""
    root = (target or work_dir(spark, "stream_attr_parse")).rstrip("/")
    parsed = parse_json(stream_table(spark, data_dir, "event_attrs"), "doc", ATTR_SCHEMA, "null")
    run(land_stream(parsed, f"{root}/checkpoint", to_folder(f"{root}/out"), "append", trigger))
    return read_landed(spark, f"{root}/out", PARSED_SCHEMA)
