"""The daily sales report, kept up to date from the raw feed as it arrives.

A book is a folder with two Parquet tables.  ``purchases`` holds every distinct
purchase line once, by sales date and with the date of its first arrival;
``report`` holds one row for each sales date.  Taking in new lines reads only
the sales dates that they touch, and rewrites only the report rows that change.

A run that stopped half-way is mended by taking the same lines in again: lines
already held add nothing, and report rows are counted from what is held.  One
writer for each book at a time is assumed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.functions.money import sum_cents
from shoplane.functions.wire import decode_lines
from shoplane.operators.layout import write_partitioned
from shoplane.plans.feed import CENTS_SQL, DECODED_LINES_SQL
from shoplane.session import staged, use_utc, work_dir
from shoplane.sources.tables import load_table, read_written

PURCHASES = "value string, price double, received_on date, sales_day string"
REPORT = "purchases bigint, revenue decimal(20,2), late_revenue decimal(20,2), last_change date, sales_day string"
#: Folder of purchases whose event time cannot be read.
NO_DAY = "unknown"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    written = read_written(spark, path, schema)
    return spark.createDataFrame([], schema) if written is None else written


def _purchases(lines: DataFrame) -> DataFrame:
    """Each distinct purchase line with its sales day and the date of its first arrival."""
    # The text search leaves few lines to group and decode.
    texts = lines.where(F.contains("value", F.lit("Purchase"))).groupBy("value").agg(F.min("received_at").alias("received_at"))
    bought = decode_lines(texts).where("event_type = 'Purchase'")
    sales_day = F.coalesce(F.to_date("ts").cast("string"), F.lit(NO_DAY))
    return bought.select("value", "price", F.to_date("received_at").alias("received_on"), sales_day.alias("sales_day"))


def _count(purchases: DataFrame) -> DataFrame:
    late = F.col("received_on") > F.col("sales_day").try_cast("date")
    return purchases.groupBy("sales_day").agg(
        F.count(F.lit(1)).alias("purchases"),
        sum_cents("price").alias("revenue"),
        sum_cents(F.when(late, F.col("price"))).alias("late_revenue"),
        F.max("received_on").alias("last_change"),
    )


def take_in(lines: DataFrame, book: str) -> list[str]:
    """Add feed lines to the book and restate the sales days that change; returns those days.

    Of equal lines only the first taken in counts, so lines should come in the
    order of their arrival.
    """
    spark = lines.sparkSession
    with staged(_purchases(lines), "new-purchases") as bought:
        # At most one value for each calendar date.
        days = [r["sales_day"] for r in bought.select("sales_day").distinct().collect()]
        touched = F.col("sales_day").isin(days)
        held = _read(spark, f"{book}/purchases", PURCHASES).where(touched)
        fresh = bought.join(held, ["sales_day", "value"], "left_anti").select(*bought.columns)
        write_partitioned(fresh, f"{book}/purchases", ["sales_day"], cluster="rebalance", mode="append")
    report = _read(spark, f"{book}/report", REPORT)
    counted = _count(_read(spark, f"{book}/purchases", PURCHASES).where(touched)).select(*report.columns)
    with staged(counted.subtract(report.where(touched)), "restated-days") as restated:
        write_partitioned(restated.coalesce(1), f"{book}/report", ["sales_day"], only_present_partitions=True)
        return sorted(r["sales_day"] for r in restated.select("sales_day").collect())


def read_book(spark: SparkSession, book: str) -> DataFrame:
    """One row for each sales date; null for purchases without a readable time."""
    report = _read(spark, f"{book}/report", REPORT)
    return report.select(F.col("sales_day").try_cast("date").alias("sales_date"), "purchases", "revenue", "late_revenue", "last_change")


def daily_sales_book(spark: SparkSession, data_dir: str, book: str | None = None) -> DataFrame:
    """Purchases and revenue per sales date, taken in from the feed one arrival day after the other."""
    use_utc(spark)
    path = book or work_dir(spark, "sales_book")
    lines = load_table(spark, data_dir, "event_lines")
    for (day,) in lines.select(F.to_date("received_at").alias("day")).distinct().orderBy("day").collect():
        begin = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
        arrived = (F.col("received_at") >= F.lit(begin)) & (F.col("received_at") < F.lit(begin + dt.timedelta(1)))
        take_in(lines.where(arrived), path)
    return read_book(spark, path)


DAILY_SALES_BOOK_SQL = f"""
WITH bought AS (
  SELECT value, CAST(timezone('UTC', any_value(ts)) AS DATE) AS sales_date, any_value(price) AS price,
         CAST(timezone('UTC', min(received_at)) AS DATE) AS received_on
  FROM ({DECODED_LINES_SQL}) d WHERE error IS NULL AND event_type = 'Purchase' GROUP BY value),
priced AS (SELECT *, {CENTS_SQL.format(p='price')} AS cents FROM bought)
SELECT sales_date, count(*) AS purchases, COALESCE(sum(cents), 0)::DECIMAL(20,2) AS revenue,
       COALESCE(sum(cents) FILTER (WHERE received_on > sales_date), 0)::DECIMAL(20,2) AS late_revenue,
       max(received_on) AS last_change
FROM priced GROUP BY sales_date
"""
