"""Active customers over any range of dates, from one small stored summary per day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.operators.merge import merge_into, read_merged
from shoplane.plans.shop import shop_events
from shoplane.session import work_dir

#: 2^14 registers: estimates of large counts have a standard error below 1 %, and a summary takes at most 16 KB.
PRECISION = 14
SPANS = (1, 7, 28)


def summarize_days(events: DataFrame, target: str) -> None:
    """Add ``events`` to the summaries at ``target``: one sketch of the customers of each UTC date.

    Sketches of one date are merged, so adding events again counts nobody twice.
    """
    timed = events.where("ts is not null").select(F.to_date("ts").alias("activity_date"), "customer_id")
    # The sketch passes over empty text, but the empty id is a customer like any other.
    customers = F.hll_sketch_agg(F.concat(F.lit("="), "customer_id"), PRECISION)
    daily = timed.groupBy("activity_date").agg(customers.alias("customers"))
    merged = F.struct(F.hll_union_agg("customers").alias("customers"))
    merge_into(events.sparkSession, daily, target, ["activity_date"], merged, buckets=1)


def read_days(spark: SparkSession, target: str) -> DataFrame:
    return read_merged(spark, target, ["activity_date", "customers"])


def active_customers(days: DataFrame, first: dt.date, last: dt.date) -> int:
    """About how many distinct customers were active from ``first`` to ``last``, both included; reads summaries only."""
    among = days.where(F.col("activity_date").between(F.lit(first), F.lit(last)))
    return among.agg(F.hll_sketch_estimate(F.hll_union_agg("customers"))).first()[0] or 0


def rolling_active_customers(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Per UTC date with events: distinct customers on that date and on the 7 and 28 days that end with it."""
    path = target or work_dir(spark, "customer_days")
    summarize_days(shop_events(spark, data_dir), path)
    days = read_days(spark, path)
    # Every summary goes to the dates whose spans cover it.
    covers = days.select(F.col("activity_date").alias("day"), "customers", F.explode(F.sequence(F.lit(0), F.lit(max(SPANS) - 1))).alias("age"))
    covers = covers.withColumn("activity_date", F.date_add("day", F.col("age"))).join(days.select("activity_date"), "activity_date", "left_semi")
    counts = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("customers")))).alias(f"customers_{n}d") for n in SPANS]
    return covers.groupBy("activity_date").agg(*counts)
