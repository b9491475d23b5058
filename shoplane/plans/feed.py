"""Jobs over the raw wire-line feed (``event_lines``).

All of them decode with :func:`shoplane.functions.wire.decode_lines`, so a
line is accepted or rejected by exactly the same rule everywhere, in batch and
in streaming.  Counting jobs aggregate with partial (map-side) aggregation,
so a hot feed or a hot customer never lands whole in one task, and set
rejects aside inside the aggregates rather than with a filter, which Catalyst
would push below the decoding and evaluate twice.  Redelivered texts are
reduced map-side to the text and its smallest ``line_id``, so a text delivered
very many times (all empty lines are one text) costs one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplane.functions.folding import fold_spelling
from shoplane.functions.money import sum_cents
from shoplane.functions.wire import decode_lines
from shoplane.operators.merge import merge_into, read_merged
from shoplane.session import use_utc, work_dir
from shoplane.sources.tables import load_table

KNOWN_EVENT_TYPES = ["AddToCart", "Purchase", "PageView", "RemoveFromCart"]

# DuckDB statement of the decoding rule, as a view body over event_lines.
DECODED_LINES_SQL = r"""
WITH s0 AS (
  SELECT *, CASE WHEN starts_with(value, '(') THEN substr(value, 2) ELSE value END AS b0 FROM event_lines
), s1 AS (
  SELECT *, CASE WHEN ends_with(b0, ')') THEN substr(b0, 1, length(b0) - 1) ELSE b0 END AS b1 FROM s0
), s2 AS (
  SELECT *, string_split(regexp_replace(b1, ',+\z', ''), ',') AS parts FROM s1
), s3 AS (
  SELECT *, CASE
      WHEN value IS NULL OR len(parts) <> 5 THEN 'field_count'
      WHEN NOT regexp_matches(parts[5], '^[\t\n\x0B\f\r ]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\t\n\x0B\f\r ]*\z') THEN 'price'
    END AS error
  FROM s2
)
SELECT line_id, received_at, feed, value,
  CASE WHEN error IS NULL THEN parts[1] END AS ts_text,
  CASE WHEN error IS NULL
        AND regexp_matches(parts[1], '^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?\z')
       THEN timezone('UTC', TRY_CAST(parts[1] AS TIMESTAMP)) END AS ts,
  CASE WHEN error IS NULL THEN parts[2] END AS customer_id,
  CASE WHEN error IS NULL THEN parts[3] END AS event_type,
  CASE WHEN error IS NULL THEN parts[4] END AS product_id,
  CASE WHEN error IS NULL
       THEN TRY_CAST(regexp_replace(parts[5], '^[\t\n\x0B\f\r ]+|[\t\n\x0B\f\r ]+\z', '', 'g') AS DOUBLE) END AS price,
  error
FROM s3
"""

# Cents of a finite price, rounded half away from zero from its shortest decimal form.
CENTS_SQL = "CASE WHEN isfinite({p}) THEN CAST(CAST({p} AS VARCHAR) AS DECIMAL(20,2)) END"


def decoded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return decode_lines(load_table(spark, data_dir, "event_lines"))


def summarize_event_types(decoded: DataFrame) -> DataFrame:
    """Accepted lines and their value per event type, repeats counted each time.

    Rejects carry a null event type and are counted out with conditional
    aggregates rather than a filter, so the decoding runs once per line
    (a filter would be pushed below the decoding and repeat it).
    """
    ok = F.col("error").isNull()
    grouped = decoded.groupBy("event_type").agg(
        F.count_if(ok).alias("events"), sum_cents(F.when(ok, F.col("price"))).alias("total_price")
    )
    return grouped.filter(F.col("events") > 0)


def event_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many events, and of what value, per event type in the raw feed (the entry job)."""
    lines = load_table(spark, data_dir, "event_lines").select("value")
    return summarize_event_types(decode_lines(lines))


EVENT_TYPE_SUMMARY_SQL = f"""
SELECT event_type, count(*) AS events,
       COALESCE(sum({CENTS_SQL.format(p='price')}), 0)::DECIMAL(20,2) AS total_price
FROM ({DECODED_LINES_SQL}) d WHERE error IS NULL GROUP BY event_type
"""


def event_line_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every wire line decoded: the raw line, the typed fields and an error code for rejects."""
    return decoded_lines(spark, data_dir).select(
        "line_id", "value", "ts_text", "ts", "customer_id", "event_type", "product_id", "price", "error"
    )


EVENT_LINE_DECODE_SQL = f"""
SELECT line_id, value, ts_text, ts, customer_id, event_type, product_id, price, error
FROM ({DECODED_LINES_SQL}) d
"""


def rejected_lines(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("error").isNotNull()).select("line_id", "feed", "value", "error")


def event_line_rejects(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the lines that cannot be decoded, with the reason, to the new folder ``target``; returns what was written."""
    path = target or work_dir(spark, "rejected_lines")
    rejected_lines(decoded_lines(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


EVENT_LINE_REJECTS_SQL = f"""
SELECT line_id, feed, value, error FROM ({DECODED_LINES_SQL}) d WHERE error IS NOT NULL
"""


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: lines, rejects by reason, accepted lines without a readable time, redeliveries.

    Redeliveries per feed = lines of the feed minus the first deliveries that
    came on it.  The smallest ``line_id`` of each text finds its feed through a
    join of ids and text digests, not of texts.
    """
    decoded = decoded_lines(spark, data_dir)
    per_feed = decoded.groupBy("feed").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("error") == "field_count").alias("field_count_errors"),
        F.count_if(F.col("error") == "price").alias("price_errors"),
        F.count_if(F.col("error").isNull() & F.col("ts").isNull()).alias("no_time"),
    )
    lines = load_table(spark, data_dir, "event_lines")
    digest = F.xxhash64("value").alias("digest")
    firsts = lines.groupBy("value").agg(F.min("line_id").alias("line_id")).select("line_id", digest)
    delivered = lines.select("line_id", digest, "feed").join(firsts, ["line_id", "digest"], "left_semi")
    firsts_per_feed = delivered.groupBy("feed").agg(F.count(F.lit(1)).alias("_firsts"))
    return per_feed.join(firsts_per_feed, "feed", "left").select(
        "feed", "lines", "field_count_errors", "price_errors", "no_time",
        (F.col("lines") - F.coalesce(F.col("_firsts"), F.lit(0))).alias("repeats"),
    )


FEED_HEALTH_SQL = f"""
WITH d AS ({DECODED_LINES_SQL}),
firsts AS (SELECT min(line_id) AS line_id FROM event_lines GROUP BY value)
SELECT feed, count(*) AS lines,
  count(*) FILTER (WHERE error = 'field_count') AS field_count_errors,
  count(*) FILTER (WHERE error = 'price') AS price_errors,
  count(*) FILTER (WHERE error IS NULL AND ts IS NULL) AS no_time,
  count(*) FILTER (WHERE f.line_id IS NULL) AS repeats
FROM d LEFT JOIN firsts f USING (line_id) GROUP BY feed
"""


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC arrival day: lines, accepted, no readable time, late (over 1 h) and ahead of time."""
    d = decoded_lines(spark, data_dir)
    ok = F.col("error").isNull()
    return d.groupBy(F.to_date("received_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(ok).alias("accepted"),
        F.count_if(ok & F.col("ts").isNull()).alias("no_time"),
        F.count_if(ok & (F.col("received_at") > F.col("ts") + F.expr("INTERVAL 1 HOUR"))).alias("late"),
        F.count_if(ok & (F.col("ts") > F.col("received_at"))).alias("ahead"),
    )


LATE_EVENT_REPORT_SQL = f"""
SELECT CAST(timezone('UTC', received_at) AS DATE) AS arrival_date, count(*) AS lines,
  count(*) FILTER (WHERE error IS NULL) AS accepted,
  count(*) FILTER (WHERE error IS NULL AND ts IS NULL) AS no_time,
  count(*) FILTER (WHERE error IS NULL AND received_at > ts + INTERVAL 1 HOUR) AS late,
  count(*) FILTER (WHERE error IS NULL AND ts > received_at) AS ahead
FROM ({DECODED_LINES_SQL}) d GROUP BY 1
"""


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line texts delivered more than once: copies, first line id, arrival span."""
    lines = load_table(spark, data_dir, "event_lines")
    return (
        lines.groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("line_id").alias("first_line_id"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .filter(F.col("copies") >= 2)
    )


REDELIVERY_REPORT_SQL = """
SELECT value, count(*) AS copies, min(line_id) AS first_line_id,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM event_lines GROUP BY value HAVING count(*) >= 2
"""


def unknown_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-type texts of accepted lines that are not one of the four known types."""
    d = decoded_lines(spark, data_dir)
    unknown = F.col("error").isNull() & ~F.col("event_type").isin(KNOWN_EVENT_TYPES)
    grouped = d.groupBy("event_type").agg(
        F.count_if(unknown).alias("lines"), F.min(F.when(unknown, F.col("line_id"))).alias("first_line_id")
    )
    return grouped.filter(F.col("lines") > 0)


UNKNOWN_EVENT_TYPES_SQL = f"""
SELECT event_type, count(*) AS lines, min(line_id) AS first_line_id
FROM ({DECODED_LINES_SQL}) d
WHERE error IS NULL AND event_type NOT IN ('AddToCart', 'Purchase', 'PageView', 'RemoveFromCart')
GROUP BY event_type
"""


def customer_activity_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, from the raw feed without rejects and redelivered copies."""
    events = decode_lines(load_table(spark, data_dir, "event_lines").select("value").distinct())
    ok = F.col("error").isNull()
    purchase = ok & (F.col("event_type") == "Purchase")
    grouped = events.groupBy("customer_id").agg(
        F.count_if(ok).alias("events"),
        F.count_if(purchase).alias("purchases"),
        sum_cents(F.when(purchase, F.col("price"))).alias("spend"),
    )
    return grouped.filter(F.col("events") > 0)


CUSTOMER_ACTIVITY_FROM_FEED_SQL = f"""
WITH d AS ({DECODED_LINES_SQL}),
firsts AS (SELECT min(line_id) AS line_id FROM d WHERE error IS NULL GROUP BY value)
SELECT customer_id, count(*) AS events,
  count(*) FILTER (WHERE event_type = 'Purchase') AS purchases,
  COALESCE(sum(CASE WHEN event_type = 'Purchase' THEN {CENTS_SQL.format(p='price')} END), 0)::DECIMAL(20,2) AS spend
FROM d JOIN firsts USING (line_id) GROUP BY customer_id
"""


def land_lines(spark: SparkSession, lines: DataFrame, target: str, buckets: int = 64) -> None:
    """Merge raw lines into the landed table keyed by line text; rejects to ``<target>_quarantine``.

    A text already landed keeps the smallest ``line_id`` seen for it, so
    redeliveries and re-runs add nothing, in any order or batching.  The fields
    depend on the text alone: only texts and ids are merged, and each distinct
    text is decoded afterwards.  The quarantine, a small share of the feed,
    uses an eighth of the buckets.
    """

    def accepted(merged: DataFrame) -> DataFrame:
        return decode_lines(merged).where("error is null").drop("ts_text", "error")

    texts = lines.select("line_id", "value")
    merge_into(spark, texts, target, ["value"], F.struct(F.min("line_id").alias("line_id")), buckets, accepted)
    rejects = rejected_lines(decode_lines(lines))
    merge_into(spark, rejects, f"{target}_quarantine", ["line_id"], F.min(F.struct("feed", "value", "error")), max(1, buckets // 8))


LANDED_COLUMNS = ["line_id", "value", "ts", "customer_id", "event_type", "product_id", "price"]


def line_landing_merge(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Land the decoded feed, one row per distinct accepted line text; returns the landed table."""
    path = target or work_dir(spark, "landed_lines")
    use_utc(spark)
    land_lines(spark, load_table(spark, data_dir, "event_lines"), path)
    return read_merged(spark, path, LANDED_COLUMNS)


LINE_LANDING_MERGE_SQL = f"""
WITH d AS ({DECODED_LINES_SQL})
SELECT line_id, value, ts, customer_id, event_type, product_id, price FROM d
WHERE error IS NULL AND line_id IN (SELECT min(line_id) FROM d WHERE error IS NULL GROUP BY value)
"""


def arrival_lag_profile(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per feed: how long accepted events take to arrive, to choose a stream watermark.

    Over accepted lines with a readable event time: lines, approximate 50th,
    95th and 99th percentile of ``received_at - ts`` in seconds (one pass of
    mergeable quantile sketches), the largest lag, and the share of lines that
    arrive more than an hour late.
    """
    d = decoded_lines(spark, data_dir)
    lag = F.unix_micros("received_at") - F.unix_micros("ts")
    timed = F.col("error").isNull() & F.col("ts").isNotNull()
    lag_s = F.when(timed, lag / F.lit(1_000_000.0))
    grouped = d.groupBy("feed").agg(
        F.count_if(timed).alias("lines"),
        F.percentile_approx(lag_s, [0.5, 0.95, 0.99], accuracy).alias("_q"),
        F.max(lag_s).alias("max_lag_s"),
        F.count_if(timed & (lag > F.lit(3_600_000_000))).alias("_late"),
    )
    return grouped.filter(F.col("lines") > 0).select(
        "feed",
        "lines",
        F.col("_q")[0].alias("p50_lag_s"),
        F.col("_q")[1].alias("p95_lag_s"),
        F.col("_q")[2].alias("p99_lag_s"),
        "max_lag_s",
        (F.col("_late") / F.col("lines")).alias("late_share"),
    )


def customer_id_folding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer id text of the accepted lines with its folded form, so look-alike ids can be brought together.

    No built-in function folds Unicode width and accents; the user function
    sees each distinct text once.
    """
    decoded = decode_lines(load_table(spark, data_dir, "event_lines"))
    ids = decoded.where("error is null").groupBy("customer_id").agg(F.count(F.lit(1)).alias("lines"))
    folded = ids.withColumn("folded_id", fold_spelling("customer_id"))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("folded_id"))
    return folded.select("customer_id", "folded_id", "lines", spellings.alias("spellings"))
