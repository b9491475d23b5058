"""Live answers that must wait: was this cart left, which view led to this purchase?

Lines arrive in order of ``received_at``, up to an hour before or after the
event that they tell of; others do not take part.  So the answer to a question
about a moment is known once a line has arrived more than an hour after it.
Every micro-batch answers what has become due with joins and windows of Spark
over its own events and those that are still open, and lands the latter beside
the answers for the next one.  A micro-batch that is run again reads and writes
the same folders, so after a restart nothing is lost or told twice.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import nullcontext
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplane.functions.wire import decode_lines
from shoplane.plans.feed import DECODED_LINES_SQL
from shoplane.session import delete_folder, use_utc, work_dir
from shoplane.sources.tables import read_written, stream_table
from shoplane.streaming.sinks import BATCH_COL, land_stream, read_landed, run, state_partitions, write_batch

# Microseconds, as times are compared.
HOUR = 3_600_000_000
DAY = 24 * HOUR
WEEK = 7 * DAY

REMINDERS = T.StructType([T.StructField("customer_id", T.StringType()), T.StructField("product_id", T.StringType()), T.StructField("added_ts", T.TimestampType())])
MATCHES = T.StructType(
    [T.StructField("line_id", T.LongType()), *REMINDERS.fields[:2], T.StructField("purchase_ts", T.TimestampType()), T.StructField("view_ts", T.TimestampType())]
)
OPEN = "customer_id string, product_id string, event_type string, at bigint, line_id bigint, received bigint, value string"


def punctual_events(lines: DataFrame, event_types: list[str]) -> DataFrame:
    """Events of these types that arrived within an hour of their time (``at``; both times in microseconds)."""
    # Searching the text costs far less than decoding it, and most lines tell of other events.
    named = lines.where(reduce(or_, (F.col("value").contains(t) for t in event_types)))
    events = decode_lines(named.withColumn("received", F.unix_micros("received_at"))).withColumn("at", F.unix_micros("ts"))
    wanted = F.col("error").isNull() & F.col("event_type").isin(event_types) & (F.abs(F.col("at") - F.col("received")) <= HOUR)
    return events.where(wanted).select("customer_id", "product_id", "event_type", "at", "line_id", "received", "value")


def left_carts(events: DataFrame, due: int) -> DataFrame:
    """Additions to the cart before ``due`` that nothing followed within a day."""
    # A purchase at the same time follows the addition; of equal additions the last one is judged.
    in_order = Window.partitionBy("customer_id", "product_id").orderBy("at", F.col("event_type") == "Purchase")
    followed = F.coalesce(F.lead("at").over(in_order) - F.col("at") <= DAY, F.lit(False))
    left = events.withColumn("followed", followed).where((F.col("event_type") == "AddToCart") & (F.col("at") < due) & ~F.col("followed"))
    return left.select("customer_id", "product_id", F.timestamp_micros("at").alias("added_ts"))


def matched_purchases(events: DataFrame, due: int) -> DataFrame:
    """Purchases before ``due`` with the latest view of the week before; a line delivered several times counts once, as first received."""
    so_far = Window.partitionBy("customer_id", "product_id").orderBy("at")
    viewed = F.max(F.when(F.col("event_type") == "PageView", F.col("at"))).over(so_far)
    purchases = events.withColumn("viewed", viewed).where((F.col("event_type") == "Purchase") & (F.col("at") < due))
    firsts = purchases.groupBy("customer_id", "product_id", "value", "at", "viewed").agg(F.min(F.struct("received", "line_id")).alias("first"))
    view = F.when(F.col("at") - F.col("viewed") <= WEEK, F.timestamp_micros("viewed"))
    return firsts.select("first.line_id", "customer_id", "product_id", F.timestamp_micros("at").alias("purchase_ts"), view.alias("view_ts"))


def _answer_when_due(lines: DataFrame, target: str, event_types: list[str], answer: Callable, wait: int, trigger: dict | None, partitions: int | None) -> None:
    """Land ``answer(events, due)`` of every micro-batch; a moment is due once a line arrived more than ``wait`` after it.

    Open is what isn't due yet, and a view for as long as a purchase may follow it.
    """
    made = set()
    longest_open = WEEK if "PageView" in event_types else 0

    def react(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last, now = (f"{BATCH_COL}={n}" for n in (batch_id - 1, batch_id))
        clock, still_open = read_written(spark, f"{target}/clock/{last}", "latest bigint"), read_written(spark, f"{target}/open/{last}", OPEN)
        before = clock.first()["latest"] if clock is not None else None
        latest = max((t for t in (before, batch.agg(F.max(F.unix_micros("received_at"))).first()[0]) if t is not None), default=0)
        events = punctual_events(batch, event_types)
        if still_open is not None:
            # What is due was answered for good: a line out of order can't change it.
            events = events.where(F.col("at") >= before - HOUR).unionByName(still_open)
        due = latest - wait
        write_batch(answer(events, due), batch_id, f"{target}/out")
        # The bound on the arrival spares decoding the lines before it again.
        recent = events.where(F.col("received") >= due - longest_open - HOUR)
        write_batch(recent.where(F.col("at") >= F.when(F.col("event_type") == "PageView", due - WEEK).otherwise(due)), batch_id, f"{target}/open")
        write_batch(spark.range(1).select(F.lit(latest).cast("bigint").alias("latest")), batch_id, f"{target}/clock")
        made.update(f"{target}/{kind}/{now}" for kind in ("open", "clock"))
        for folder in [f for f in made if not f.endswith((f"/{last}", f"/{now}"))]:
            delete_folder(spark, folder)
            made.remove(folder)

    with state_partitions(lines.sparkSession, partitions) if partitions else nullcontext():
        query = land_stream(lines, f"{target}/checkpoint", react, "append", trigger)
    run(query)


def remind_of_carts(lines: DataFrame, target: str, trigger: dict | None = None, partitions: int | None = None) -> DataFrame:
    """Run the reminders over a stream of feed lines; returns all that were reported so far (see ``cart_reminders``)."""
    spark = use_utc(lines.sparkSession)
    _answer_when_due(lines, target, ["AddToCart", "Purchase"], left_carts, DAY + HOUR, trigger, partitions)
    return read_landed(spark, f"{target}/out", REMINDERS)


def match_purchases(lines: DataFrame, target: str, trigger: dict | None = None, partitions: int | None = None) -> DataFrame:
    """Run the matching over a stream of feed lines; returns all that were reported so far (see ``purchase_view_match``)."""
    spark = use_utc(lines.sparkSession)
    _answer_when_due(lines, target, ["PageView", "Purchase"], matched_purchases, HOUR, trigger, partitions)
    return read_landed(spark, f"{target}/out", MATCHES)


def cart_reminders(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Products put in the cart and neither bought nor added again within a day, each reported once, when the day has passed."""
    return remind_of_carts(stream_table(spark, data_dir, "event_lines"), target or work_dir(spark, "cart_reminders"))


def purchase_view_match(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Each purchase of the live feed with the customer's latest view of the product in the week before it."""
    return match_purchases(stream_table(spark, data_dir, "event_lines"), target or work_dir(spark, "purchase_view_match"))


_PUNCTUAL_SQL = f"""
WITH punctual AS (
  SELECT * FROM ({DECODED_LINES_SQL}) d
  WHERE error IS NULL AND ts BETWEEN received_at - INTERVAL 1 HOUR AND received_at + INTERVAL 1 HOUR)
"""

CART_REMINDERS_SQL = f"""
{_PUNCTUAL_SQL}
SELECT DISTINCT customer_id, product_id, ts AS added_ts FROM punctual a
WHERE event_type = 'AddToCart' AND (SELECT max(received_at) FROM event_lines) > ts + INTERVAL 25 HOUR
  AND NOT EXISTS (
    FROM punctual b
    WHERE b.customer_id = a.customer_id AND b.product_id = a.product_id AND b.ts <= a.ts + INTERVAL 24 HOUR
      AND (b.event_type = 'Purchase' AND b.ts >= a.ts OR b.event_type = 'AddToCart' AND b.ts > a.ts))
"""

PURCHASE_VIEW_MATCH_SQL = f"""
{_PUNCTUAL_SQL},
purchases AS (
  FROM punctual WHERE event_type = 'Purchase' AND (SELECT max(received_at) FROM event_lines) > ts + INTERVAL 1 HOUR
  QUALIFY row_number() OVER (PARTITION BY value ORDER BY received_at, line_id) = 1)
SELECT p.line_id, p.customer_id, p.product_id, p.ts AS purchase_ts, max(v.ts) AS view_ts
FROM purchases p LEFT JOIN punctual v
  ON v.event_type = 'PageView' AND v.customer_id = p.customer_id AND v.product_id = p.product_id
 AND v.ts BETWEEN p.ts - INTERVAL 7 DAY AND p.ts
GROUP BY ALL
"""
