"""What customers do one thing after another: visits, purchases that go together, prices seen before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplane.operators.carry import sessions, with_latest_before
from shoplane.operators.pairs import top_pairs
from shoplane.plans.shop import shop_events


def customer_sessions(spark: SparkSession, data_dir: str, gap_minutes: float = 30, num_partitions: int | None = None) -> DataFrame:
    """Each customer's visits: events with at most ``gap_minutes`` between neighbours, with their number and purchases."""
    bought = (F.col("event_type") == "Purchase").cast("bigint")
    return sessions(shop_events(spark, data_dir), "customer_id", "ts", gap_minutes * 60, {"purchases": bought}, num_partitions)


CUSTOMER_SESSIONS_SQL = """
WITH marked AS (
  SELECT *, COALESCE(ts - lag(ts) OVER w > INTERVAL 30 MINUTE, true) AS starts
  FROM shop_events WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY customer_id ORDER BY ts)),
numbered AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY customer_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS session
  FROM (SELECT * REPLACE (starts AND row_number() OVER (PARTITION BY customer_id, ts ORDER BY starts DESC, event_id) = 1 AS starts) FROM marked))
SELECT customer_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'Purchase') AS purchases
FROM numbered GROUP BY customer_id, session
"""


def products_bought_together(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` pairs of products that most customers have both bought, and how far that exceeds chance."""
    bought = shop_events(spark, data_dir).where("event_type = 'Purchase'")
    top = top_pairs(bought, "customer_id", "product_id", k)
    # A list of k rows: one task can number it.
    rank = F.row_number().over(Window.orderBy(F.desc("groups"), "a", "b")).alias("rank")
    return top.select(rank, F.col("a").alias("product_a"), F.col("b").alias("product_b"), F.col("groups").alias("customers"), "lift")


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH bought AS (SELECT DISTINCT customer_id, product_id FROM shop_events WHERE event_type = 'Purchase'),
sizes AS (SELECT product_id, count(*) AS n FROM bought GROUP BY 1),
pairs AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS customers
  FROM bought x JOIN bought y ON x.customer_id = y.customer_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT row_number() OVER (ORDER BY customers DESC, product_a, product_b) AS rank, product_a, product_b, customers,
       customers * (SELECT count(DISTINCT customer_id) FROM bought)::DOUBLE / (a.n * b.n) AS lift
FROM pairs JOIN sizes a ON a.product_id = product_a JOIN sizes b ON b.product_id = product_b
ORDER BY rank LIMIT 100
"""


def last_seen_price(spark: SparkSession, data_dir: str, num_partitions: int | None = None) -> DataFrame:
    """Every event with the price last seen for its product, and when."""
    events = shop_events(spark, data_dir).select("event_id", "product_id", "ts", "price")
    return with_latest_before(events, "product_id", "ts", "event_id", {"last_ts": "ts", "last_price": "price"}, num_partitions)


LAST_SEEN_PRICE_SQL = """
WITH points AS (
  SELECT product_id, ts, arg_max(price, event_id) AS price FROM shop_events WHERE ts IS NOT NULL GROUP BY ALL),
known AS (
  SELECT product_id, ts, lag(ts) OVER w AS last_ts, lag(price) OVER w AS last_price
  FROM points WINDOW w AS (PARTITION BY product_id ORDER BY ts))
SELECT e.event_id, e.product_id, e.ts, e.price, k.last_ts, k.last_price
FROM shop_events e LEFT JOIN known k ON e.product_id = k.product_id AND e.ts = k.ts
"""
