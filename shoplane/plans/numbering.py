"""Row numbering jobs over the landed events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.operators.numbering import sequence_numbers, with_unique_id
from shoplane.sources.tables import load_table

def event_time_order() -> list:
    """ts ascending with null times first, then event_id: a total order over events."""
    return [F.col("ts").asc_nulls_first(), F.col("event_id").asc()]


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "shop_events")


def parallel_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 1..N numbering by (ts nulls first, event_id), computed in parallel ranges."""
    e = _events(spark, data_dir).select("event_id", "ts")
    return sequence_numbers(e, event_time_order(), name="rn").select("event_id", "rn")


def global_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dense 1..N sequence over the whole table in event-time order.

    The numbering is the parallel one: the same values as a single ordered
    window, without moving every row into one partition.
    """
    return parallel_row_number(spark, data_dir)


ROW_NUMBER_SQL = """
SELECT event_id, row_number() OVER (ORDER BY ts ASC NULLS FIRST, event_id) AS rn FROM shop_events
"""


def unique_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """A unique 64-bit id per event, assigned without any shuffle."""
    return with_unique_id(_events(spark, data_dir).select("event_id"), "row_uid")


def per_customer_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's events numbered in event-time order, with the customer's event count."""
    e = _events(spark, data_dir).select("event_id", "customer_id", "ts")
    out = sequence_numbers(
        e, event_time_order(), partition_by=["customer_id"], name="seq", total_name="events_in_customer"
    )
    return out.select("event_id", "customer_id", F.col("seq").cast("int"), "events_in_customer")


PER_CUSTOMER_SEQUENCE_SQL = """
SELECT event_id, customer_id,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY ts ASC NULLS FIRST, event_id) AS INTEGER) AS seq,
       count(*) OVER (PARTITION BY customer_id) AS events_in_customer
FROM shop_events
"""
