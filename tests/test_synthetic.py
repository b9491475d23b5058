import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplane.functions.wire import decode_lines
from shoplane.plans import synthetic
from shoplane.sources.synthetic import generate_events
from tests.oracle import assert_same


def test_known_rows(spark):
    ids = spark.range(0, 2).withColumnRenamed("id", "event_id")
    rows = {r.event_id: r for r in generate_events(ids).collect()}
    assert rows[0].ts == dt.datetime(2024, 1, 9, 8, 18, 37, 539000)
    assert (rows[0].customer_id, rows[0].event_type, rows[0].product_id, rows[0].price) == (
        "CId74", "RemoveFromCart", "PId4819", 89.07938142936024)
    assert rows[1].ts == dt.datetime(2024, 1, 23, 16, 20, 10, 486000)
    assert (rows[1].customer_id, rows[1].event_type, rows[1].product_id, rows[1].price) == (
        "CId11", "RemoveFromCart", "PId140", 23.104619068156563)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql_and_ignores_partitioning(spark, data_root, which):
    d = f"{data_root}/{which}"
    assert_same(synthetic.synthetic_events(spark, d), d, synthetic.SYNTHETIC_EVENTS_SQL)
    a = synthetic.synthetic_events(spark, d)
    b = generate_events(spark.read.parquet(f"{d}/shop_events.parquet").select("event_id").repartition(7))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_line_feed_round_trip(spark, sf001, tmp_path):
    folder = str(tmp_path / "feed")
    lines = synthetic.synthetic_line_feed(spark, sf001, target=folder)
    assert lines.filter(F.col("line").isNull()).count() == 0
    text = spark.read.text(folder)
    assert text.count() == 10000
    decoded = decode_lines(text)
    assert decoded.filter("error IS NOT NULL").count() == 0
    events = synthetic.synthetic_events(spark, sf001)
    back = decoded.select("ts", "customer_id", "event_type", "product_id", "price")
    assert back.exceptAll(events.drop("event_id")).count() == 0


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_export_round_trip(spark, data_root, which, tmp_path):
    d = f"{data_root}/{which}"
    folder = str(tmp_path / "export")
    out = synthetic.event_line_export(spark, d, target=folder)
    events = spark.read.parquet(f"{d}/shop_events.parquet")
    joined = out.join(events, "event_id")
    assert out.count() == events.count()
    nulls = joined.filter(F.col("line").isNull())
    assert nulls.filter("ts IS NOT NULL AND NOT (customer_id RLIKE '[,\\r\\n]' OR event_type RLIKE '[,\\r\\n]' "
                        "OR product_id RLIKE '[,\\r\\n]')").count() == 0
    written = spark.read.text(folder)
    assert written.count() == out.filter(F.col("line").isNotNull()).count()
    decoded = decode_lines(joined.filter(F.col("line").isNotNull()).select(
        "event_id", F.col("line").alias("value"), F.col("ts").alias("ts0"), F.col("customer_id").alias("c0"),
        F.col("event_type").alias("t0"), F.col("product_id").alias("p0"), F.col("price").alias("pr0")))
    bad = decoded.filter(
        F.col("error").isNotNull()
        | ~F.col("ts").eqNullSafe(F.col("ts0"))
        | (F.col("customer_id") != F.col("c0")) | (F.col("event_type") != F.col("t0"))
        | (F.col("product_id") != F.col("p0"))
        | ~(F.col("price").eqNullSafe(F.col("pr0")) | (F.isnan("price") & F.isnan("pr0"))))
    assert bad.count() == 0


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_lines_match_sql(spark, data_root, which, tmp_path):
    d = f"{data_root}/{which}"
    assert_same(synthetic.synthetic_line_feed(spark, d, target=str(tmp_path / "feed")), d, synthetic.SYNTHETIC_LINE_FEED_SQL)
    assert_same(synthetic.event_line_export(spark, d, target=str(tmp_path / "export")), d, synthetic.EVENT_LINE_EXPORT_SQL)


def test_price_text_layout(spark):
    import duckdb

    values = [0.00015, 1.5e-10, 12345678.9, 1e22, 100.0, 0.001, 0.0009999, 1e7, 9999999.5, 0.0, 1.2345e-5,
              -2.5e-7, 19.99, 1.7976931348623157e308, float("nan"), float("inf")]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "x double").select(F.col("x").cast("string")).collect()]
    con = duckdb.connect()
    want = [con.execute(f"SELECT {synthetic.price_text_sql('x')} FROM (SELECT ?::DOUBLE AS x)", [v]).fetchone()[0]
            for v in values]
    assert got == want
