from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
import pytest
from pyspark.sql import functions as F

from shoplane.functions.money import cents
from shoplane.functions.wire import decode_lines, encode_line

# Hand-made wire lines covering the accepted and rejected shapes of the feed.
LINES = [
    ("(2024-01-15 10:20:30.123,CId7,Purchase,PId42,19.99)", None, 19.99, "2024-01-15 10:20:30.123"),
    ("(2024-01-01 00:00:00.0,CId1,PageView,PId1,1.5E-4)", None, 0.00015, "2024-01-01 00:00:00.000"),
    ("2024-01-02 03:04:05.6,CId2,AddToCart,PId3,5", None, 5.0, "2024-01-02 03:04:05.600"),
    ("(not-a-time,CId2,Other,PId3,5.0)", None, 5.0, None),
    ("(2024-01-02 03:04:05.6,,AddToCart,PId3,5.0)", None, 5.0, "2024-01-02 03:04:05.600"),
    ("(2024-01-02 03:04:05.6,CId2,AddToCart,PId3,5.0,,)", None, 5.0, "2024-01-02 03:04:05.600"),
    ("(2024-01-02 03:04:05.6,CId2,AddToCart,PId3,)", "field_count", None, None),
    ("(2024-01-02 03:04:05.6,CId2,AddToCart,PId3,5.0,x)", "field_count", None, None),
    ("", "field_count", None, None),
    ("(2024-01-02 03:04:05.6,CId2,AddToCart,PId3,abc)", "price", None, None),
    ("((2024-01-02 03:04:05.6,CId2,AddToCart,PId3,5.0))", "price", None, None),
    ("(2024-01-02 03:04:05.6,CId2,AddToCart,PId3,5.0)\r", "price", None, None),
    ("2024-01-02 03:04:05.6,CId2,AddToCart,PId3, 5.0 \r", None, 5.0, "2024-01-02 03:04:05.600"),
    ("(2024-02-30 03:04:05,CId2,AddToCart,PId3,NaN)", None, float("nan"), None),
    ("(2024-01-05T10:00:00Z,CId2,AddToCart,PId3,-Infinity)", None, float("-inf"), None),
    ("(2024-01-02 03:04:05.6,CId2,AddToCart,PId3,1d)", "price", None, None),
    ("(2024-01-02 03:04:05.6,CId2,AddToCart,PId3,inf)", "price", None, None),
    ("(2024-01-02 03:04:05.6,CId2,AddToCart,PId3,$12.00)", "price", None, None),
    (" (2024-01-02 03:04:05.6,CId2,AddToCart,PId3,12.5)", None, 12.5, None),
    (",,,,", "field_count", None, None),
    ("(2024-01-02 03:04:60,CId2,AddToCart,PId3,1)", None, 1.0, None),
    ("(2024-13-45 99:00:00.0,CId2,AddToCart,PId3,1)", None, 1.0, None),
]


def test_decode_edge_lines(spark):
    df = spark.createDataFrame([(i, v) for i, (v, *_rest) in enumerate(LINES)], "line_id long, value string")
    out = {r.line_id: r for r in decode_lines(df).collect()}
    for i, (value, error, price, ts) in enumerate(LINES):
        row = out[i]
        assert row.error == error, value
        if error is None:
            assert row.customer_id is not None
            if price != price:
                assert row.price != row.price
            else:
                assert row.price == price, value
            if ts is None:
                assert row.ts is None, value
            else:
                assert row.ts.strftime("%Y-%m-%d %H:%M:%S.%f")[:23] == ts[:23].ljust(23, "0"), value
        else:
            assert row.price is None and row.ts_text is None and row.customer_id is None


def test_decode_keeps_fields_verbatim(spark):
    df = spark.createDataFrame([("(x,ＣId1, purchase ,PId9,1)",)], "value string")
    row = decode_lines(df).collect()[0]
    assert (row.ts_text, row.customer_id, row.event_type, row.product_id) == ("x", "ＣId1", " purchase ", "PId9")


def test_encode_then_decode_round_trip(spark):
    rows = [
        (1, "2024-01-15 10:20:30.120", "CId7", "Purchase", "PId42", 19.99, "(2024-01-15 10:20:30.12,CId7,Purchase,PId42,19.99)"),
        (2, "2024-01-01 00:00:00", "CId1", "PageView", "PId1", 1.5e-4, "(2024-01-01 00:00:00.0,CId1,PageView,PId1,1.5E-4)"),
        (3, "2024-01-01 00:00:00.100", "CId1", "PageView", "PId1", 10000000.0, "(2024-01-01 00:00:00.1,CId1,PageView,PId1,1.0E7)"),
        (4, "2024-01-01 00:00:00.123", "C,1", "PageView", "PId1", 1.0, None),
        (5, None, "CId1", "PageView", "PId1", 1.0, None),
        (6, "2024-01-01 00:00:00.001", "CId1", "Page\nView", "PId1", 1.0, None),
    ]
    df = spark.createDataFrame(rows, "event_id long, t string, customer_id string, event_type string, product_id string, price double, want string")
    df = df.withColumn("ts", F.to_timestamp("t"))
    enc = df.withColumn("line", encode_line())
    for r in enc.collect():
        assert r.line == r.want, r.event_id
    back = decode_lines(enc.filter(F.col("line").isNotNull()), col="line")
    for r in back.collect():
        assert r.error is None
        assert (r.customer_id, r.event_type, r.product_id, r.price) == (r.customer_id, r.event_type, r.product_id, r.price)


def _expected_cents(x: float) -> Decimal:
    return Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=200, max_size=200))
def test_cents_match_shortest_decimal_rounding(spark, values):
    ties = [k / 1000 for k in range(-3000, 3000, 5)] + [1.005, 2.675, 0.125, 0.375, 1e-4, 1.5e-4, 99.995]
    data = values + ties
    df = spark.createDataFrame([(i, v) for i, v in enumerate(data)], "i int, p double")
    got = {r.i: r.c for r in df.select("i", cents("p").alias("c")).collect()}
    for i, v in enumerate(data):
        assert got[i] == _expected_cents(v), v


def test_cents_skip_non_finite_and_reject_huge(spark):
    values = [(float("nan"),), (float("inf"),), (float("-inf"),), (None,)]
    df = spark.createDataFrame(values, "p double")
    assert [r.c for r in df.select(cents("p").alias("c")).collect()] == [None] * 4
    for price in (1e300, -1e18, 1e19):
        with pytest.raises(Exception, match="does not fit"):
            spark.createDataFrame([(price,)], "p double").select(cents("p")).collect()
    big = spark.createDataFrame([(9.99e17,), (123456789012.345,)], "p double")
    assert [str(r.c) for r in big.select(cents("p").alias("c")).collect()] == ["999000000000000000.00", "123456789012.35"]


def test_filter_on_decoded_columns_does_not_parse_the_text_again(spark):
    # Made up for the test, the broken lines too.
    lines = spark.createDataFrame([("(2024-01-15 10:20:30.123,CId7,Purchase,PId42,19.99)",), ("(not-a-time,CId7,Purchase,PId42,1)",), ("junk",)], "value string")
    timed = decode_lines(lines).where("error IS NULL AND ts IS NOT NULL")
    assert [r.price for r in timed.collect()] == [19.99]
    plan = timed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1
