"""Reports over the landed events (``shop_events``).

Keys compare exactly: case, spaces and Unicode are significant and the empty
string is a key like any other.  One customer holds about a tenth of all
rows, so every grouping here is an algebraic aggregate that Spark combines
map-side (partial aggregation) before the shuffle; no job gathers a
customer's rows into one task.  Top-k reports use ``orderBy().limit()``,
which Spark plans as a per-partition top-k followed by a merge of k rows per
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplane.functions.money import sum_cents
from shoplane.operators.scores import rank_score
from shoplane.session import stage, use_utc
from shoplane.sources.tables import load_table

# Cents of a finite price, rounded half away from zero from its shortest decimal form.
CENTS_SQL = "CASE WHEN isfinite({p}) THEN CAST(CAST({p} AS VARCHAR) AS DECIMAL(20,2)) END"


def shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return load_table(spark, data_dir, "shop_events")


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: events, purchases, spend in cents, first and last event time."""
    e = shop_events(spark, data_dir)
    purchase = F.col("event_type") == "Purchase"
    return e.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(purchase).alias("purchases"),
        sum_cents(F.when(purchase, F.col("price"))).alias("spend"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


CUSTOMER_ACTIVITY_SQL = f"""
SELECT customer_id, count(*) AS events,
  count(*) FILTER (WHERE event_type = 'Purchase') AS purchases,
  COALESCE(sum(CASE WHEN event_type = 'Purchase' THEN {CENTS_SQL.format(p='price')} END), 0)::DECIMAL(20,2) AS spend,
  min(ts) AS first_ts, max(ts) AS last_ts
FROM shop_events GROUP BY customer_id
"""


def top_k(df: DataFrame, k: int, order: list, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank (k rows per partition move)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def product_purchase_top(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products bought most often, with their purchase revenue."""
    e = shop_events(spark, data_dir).filter(F.col("event_type") == "Purchase")
    per_product = e.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("purchases"), sum_cents("price").alias("revenue")
    )
    ranked = top_k(per_product, k, [F.col("purchases").desc(), F.col("product_id").asc()])
    return ranked.select("rank", "product_id", "purchases", "revenue")


PRODUCT_PURCHASE_TOP_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY purchases DESC, product_id) AS INTEGER) AS rank, product_id, purchases, revenue
FROM (SELECT product_id, count(*) AS purchases,
             COALESCE(sum({CENTS_SQL.format(p='price')}), 0)::DECIMAL(20,2) AS revenue
      FROM shop_events WHERE event_type = 'Purchase' GROUP BY product_id)
ORDER BY purchases DESC, product_id LIMIT 10
"""


def daily_type_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and value per UTC event date (null date for unreadable times) and event type."""
    e = shop_events(spark, data_dir)
    return e.groupBy(F.to_date("ts").alias("event_date"), "event_type").agg(
        F.count(F.lit(1)).alias("events"), sum_cents("price").alias("total_price")
    )


DAILY_TYPE_REVENUE_SQL = f"""
SELECT CAST(timezone('UTC', ts) AS DATE) AS event_date, event_type, count(*) AS events,
       COALESCE(sum({CENTS_SQL.format(p='price')}), 0)::DECIMAL(20,2) AS total_price
FROM shop_events GROUP BY 1, 2
"""


def hourly_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per one-hour tumbling window of event time and event type."""
    e = shop_events(spark, data_dir).filter(F.col("ts").isNotNull())
    return e.groupBy(F.window("ts", "1 hour").start.alias("window_start"), "event_type").agg(
        F.count(F.lit(1)).alias("events")
    )


HOURLY_TYPE_COUNTS_SQL = """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS window_start, event_type, count(*) AS events
FROM shop_events WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def price_stats_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min, max, mean and sample standard deviation of price per event type."""
    e = shop_events(spark, data_dir)
    return e.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
        F.stddev_samp("price").alias("stddev_price"),
    )


PRICE_STATS_BY_TYPE_SQL = """
SELECT event_type, count(*) AS events, min(price) AS min_price, max(price) AS max_price,
       avg(price) AS avg_price, stddev_samp(price) AS stddev_price
FROM shop_events GROUP BY event_type
"""


def approx_price_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Price quartiles per event type from one pass of mergeable quantile sketches.

    ``accuracy`` bounds the rank error to n / accuracy per group.
    """
    e = shop_events(spark, data_dir)
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return (
        e.groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("events"), q.alias("_q"))
        .select("event_type", "events", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75"])])
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct customers per event type from HyperLogLog++ sketches (relative std. error ``rsd``)."""
    e = shop_events(spark, data_dir)
    return e.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers_approx"),
    )


def exact_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct customers per event type (de-duplicated map-side first)."""
    e = shop_events(spark, data_dir)
    return e.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("customer_id").alias("customers")
    )


EXACT_DISTINCT_CUSTOMERS_SQL = """
SELECT event_type, count(*) AS events, count(DISTINCT customer_id) AS customers
FROM shop_events GROUP BY event_type
"""


def key_skew(df: DataFrame, key: str, k: int = 20) -> DataFrame:
    """The ``k`` heaviest values of ``key``, their row counts and share of all rows."""
    total = df.count()
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    ranked = top_k(per_key, k, [F.col("rows").desc(), F.col(key).asc()])
    share = F.col("rows") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return ranked.select(F.col("rank").cast("int"), key, "rows", share.alias("share"))


def customer_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 heaviest customer ids and their share of all rows, to plan skew handling."""
    return key_skew(shop_events(spark, data_dir), "customer_id", 20)


CUSTOMER_KEY_SKEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rows DESC, customer_id) AS INTEGER) AS rank, customer_id, rows,
       rows / (SELECT count(*) FROM shop_events) AS share
FROM (SELECT customer_id, count(*) AS rows FROM shop_events GROUP BY customer_id)
ORDER BY rows DESC, customer_id LIMIT 20
"""


def price_band_histogram(spark: SparkSession, data_dir: str, width: float = 10.0, top: float = 100.0) -> DataFrame:
    """Events and value per price band of ``width`` over [0, top); other prices in band null."""
    e = shop_events(spark, data_dir)
    p = F.col("price")
    band = F.when((p >= 0) & (p < top), F.floor(p / F.lit(width)).try_cast("int"))
    return e.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("events"), sum_cents("price").alias("total_price")
    )


PRICE_BAND_HISTOGRAM_SQL = f"""
SELECT CASE WHEN price >= 0 AND price < 100 THEN CAST(floor(price / 10) AS INTEGER) END AS band,
       count(*) AS events, COALESCE(sum({CENTS_SQL.format(p='price')}), 0)::DECIMAL(20,2) AS total_price
FROM shop_events GROUP BY 1
"""


def first_purchase_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's earliest purchase (ties by smaller event id)."""
    e = shop_events(spark, data_dir).filter((F.col("event_type") == "Purchase") & F.col("ts").isNotNull())
    first = e.groupBy("customer_id").agg(F.min(F.struct("ts", "event_id", "product_id", "price")).alias("f"))
    return first.select("customer_id", "f.event_id", "f.ts", "f.product_id", "f.price")


FIRST_PURCHASE_PER_CUSTOMER_SQL = """
SELECT customer_id, event_id, ts, product_id, price FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ts, event_id) AS rn
  FROM shop_events WHERE event_type = 'Purchase' AND ts IS NOT NULL) WHERE rn = 1
"""


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """(customer, product) pairs added to the cart with no purchase at or after the last add."""
    e = shop_events(spark, data_dir).filter(F.col("ts").isNotNull())
    pairs = e.groupBy("customer_id", "product_id").agg(
        F.max(F.when(F.col("event_type") == "AddToCart", F.col("ts"))).alias("last_add_ts"),
        F.max(F.when(F.col("event_type") == "Purchase", F.col("ts"))).alias("_last_purchase"),
    )
    abandoned = F.col("last_add_ts").isNotNull() & (
        F.col("_last_purchase").isNull() | (F.col("_last_purchase") < F.col("last_add_ts"))
    )
    return pairs.filter(abandoned).select("customer_id", "product_id", "last_add_ts")


CART_ABANDONMENT_SQL = """
SELECT customer_id, product_id, last_add_ts FROM (
  SELECT customer_id, product_id,
         max(ts) FILTER (WHERE event_type = 'AddToCart') AS last_add_ts,
         max(ts) FILTER (WHERE event_type = 'Purchase') AS last_purchase
  FROM shop_events WHERE ts IS NOT NULL GROUP BY 1, 2)
WHERE last_add_ts IS NOT NULL AND (last_purchase IS NULL OR last_purchase < last_add_ts)
"""


def daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC event date: page views, cart adds, purchases, buying customers and step conversions.

    Event types compare exactly; rows with an unreadable time are left out.
    ``cart_rate`` = cart adds / page views and ``purchase_rate`` = purchases /
    cart adds, null when the denominator is 0.
    """
    e = shop_events(spark, data_dir).filter(F.col("ts").isNotNull())
    t = F.col("event_type")
    daily = e.groupBy(F.to_date("ts").alias("event_date")).agg(
        F.count_if(t == "PageView").alias("page_views"),
        F.count_if(t == "AddToCart").alias("cart_adds"),
        F.count_if(t == "Purchase").alias("purchases"),
        F.count_distinct(F.when(t == "Purchase", F.col("customer_id"))).alias("buying_customers"),
    )
    return daily.select(
        "*",
        F.try_divide(F.col("cart_adds"), F.col("page_views")).alias("cart_rate"),
        F.try_divide(F.col("purchases"), F.col("cart_adds")).alias("purchase_rate"),
    )


DAILY_FUNNEL_SQL = """
SELECT CAST(timezone('UTC', ts) AS DATE) AS event_date,
  count(*) FILTER (WHERE event_type = 'PageView') AS page_views,
  count(*) FILTER (WHERE event_type = 'AddToCart') AS cart_adds,
  count(*) FILTER (WHERE event_type = 'Purchase') AS purchases,
  count(DISTINCT customer_id) FILTER (WHERE event_type = 'Purchase') AS buying_customers,
  CASE WHEN count(*) FILTER (WHERE event_type = 'PageView') > 0
       THEN count(*) FILTER (WHERE event_type = 'AddToCart') / count(*) FILTER (WHERE event_type = 'PageView') END AS cart_rate,
  CASE WHEN count(*) FILTER (WHERE event_type = 'AddToCart') > 0
       THEN count(*) FILTER (WHERE event_type = 'Purchase') / count(*) FILTER (WHERE event_type = 'AddToCart') END AS purchase_rate
FROM shop_events WHERE ts IS NOT NULL GROUP BY 1
"""


CUSTOMER_RETENTION_SQL = """
WITH days AS (SELECT DISTINCT customer_id, CAST(timezone('UTC', ts) AS DATE) AS day FROM shop_events WHERE ts IS NOT NULL),
  cohorts AS (SELECT customer_id, min(day) AS cohort_date FROM days GROUP BY ALL),
  sizes AS (SELECT cohort_date, count(*) AS cohort_size FROM cohorts GROUP BY ALL)
SELECT cohort_date, CAST(day - cohort_date AS INTEGER) AS day_offset, count(*) AS customers, any_value(cohort_size) AS cohort_size
FROM days JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_date) GROUP BY 1, 2
"""


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date of first activity: how many customers are active on each day from then on."""
    use_utc(spark)
    events = load_table(spark, data_dir, "shop_events").where("ts is not null")
    # One row per customer and active day: repeated events are combined map-side.
    days = events.select("customer_id", F.to_date("ts").alias("day")).distinct()
    cohort = F.min("day").over(Window.partitionBy("customer_id"))
    offsets = days.withColumn("cohort_date", cohort).withColumn("day_offset", F.date_diff("day", "cohort_date"))
    counts = offsets.groupBy("cohort_date", "day_offset").agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("day_offset") == 0, F.col("customers"))).over(Window.partitionBy("cohort_date"))
    return counts.withColumn("cohort_size", size)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every buying customer with scores from 1 to 5 for how recently, how often and for how much they bought.

    A score counts the fifths of all buying customers that did worse; 5 is best
    and equal figures have equal scores.
    """
    bought = shop_events(spark, data_dir).where("event_type = 'Purchase' and ts is not null")
    figures = bought.groupBy("customer_id").agg(
        F.max(F.to_date("ts")).alias("last_date"), F.count(F.lit(1)).alias("purchases"), sum_cents("price").alias("spend")
    )
    figures = stage(figures, "customer-figures")
    customers, latest = figures.agg(F.count(F.lit(1)), F.max("last_date")).first()
    figures = figures.withColumn("days_since", F.date_diff(F.lit(latest), "last_date"))
    better = {"recency": -F.col("days_since"), "frequency": F.col("purchases"), "value": F.col("spend")}
    scores = [rank_score(figures, by, customers).cast("int").alias(name) for name, by in better.items()]
    return figures.select("customer_id", "days_since", "purchases", "spend", *scores)


CUSTOMER_SEGMENTS_SQL = f"""
WITH figures AS (
  SELECT customer_id, max(CAST(timezone('UTC', ts) AS DATE)) AS last_date, count(*) AS purchases,
         COALESCE(sum({CENTS_SQL.format(p='price')}), 0)::DECIMAL(20,2) AS spend
  FROM shop_events WHERE event_type = 'Purchase' AND ts IS NOT NULL GROUP BY customer_id)
SELECT customer_id, CAST(max(last_date) OVER () - last_date AS INTEGER) AS days_since, purchases, spend,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_date) - 1) // count(*) OVER () AS INTEGER) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () AS INTEGER) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INTEGER) AS value
FROM figures
"""
