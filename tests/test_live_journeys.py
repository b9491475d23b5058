import duckdb
import pytest

from shoplane.sources.tables import EVENT_LINES, stream_folder
from shoplane.streaming import journeys
from tests.oracle import assert_same

JOBS = [(journeys.cart_reminders, journeys.remind_of_carts, journeys.CART_REMINDERS_SQL), (journeys.purchase_view_match, journeys.match_purchases, journeys.PURCHASE_VIEW_MATCH_SQL)]
NAMES = ["reminders", "matches"]


@pytest.mark.parametrize("job,_,sql", JOBS, ids=NAMES)
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_whole_feed_matches_sql(spark, data_root, job, _, sql, which):
    d = f"{data_root}/{which}"
    assert_same(job(spark, d), d, sql)


@pytest.mark.parametrize("_,job,sql", JOBS, ids=NAMES)
def test_settled_as_time_passes_and_once_after_restarts(spark, sf0001, tmp_path, _, job, sql):
    feed = tmp_path / "feed"
    feed.mkdir()
    con = duckdb.connect()
    table = f"read_parquet('{sf0001}/event_lines.parquet')"
    days = [d for (d,) in con.execute(f"SELECT DISTINCT received_at::DATE FROM {table} ORDER BY 1").fetchall()]
    told = []
    for part in range(4):
        some = ",".join(f"'{d}'" for d in days[part * 8 : part * 8 + 8])
        con.execute(f"COPY (SELECT * FROM {table} WHERE received_at::DATE IN ({some}) ORDER BY line_id) TO '{feed}/{part}.parquet' (FORMAT PARQUET)")
        # Every call starts a new query on the same checkpoint.
        got = job(stream_folder(spark, str(feed), EVENT_LINES), str(tmp_path / "job"), partitions=4)
        told.append(got.count())
        before = tmp_path / f"until{part}"
        before.mkdir()
        con.execute(f"COPY (SELECT * FROM read_parquet('{feed}/*.parquet')) TO '{before}/event_lines.parquet' (FORMAT PARQUET)")
        assert_same(got, str(before), sql)
    assert sorted(set(told)) == told


EVENTS = "customer_id string, product_id string, event_type string, at bigint, line_id bigint, received bigint, value string"


def _events(spark, *rows):
    """Events made up for the test."""
    return spark.createDataFrame([("c", "p", kind, at, line, at + line, value) for line, (kind, at, value) in enumerate(rows)], EVENTS)


def _micros(df, *columns):
    return sorted(tuple(r) for r in df.selectExpr(*(f"unix_micros({c})" for c in columns)).collect())


def test_purchase_finds_the_view_of_exactly_a_week_before(spark):
    week = journeys.WEEK
    events = _events(spark, ("PageView", 0, "v"), ("Purchase", week, "a"), ("Purchase", week, "a"), ("Purchase", week + 1, "b"), ("Purchase", week + 5, "not due"))
    got = journeys.matched_purchases(events, week + 5)
    assert sorted(r.line_id for r in got.collect()) == [1, 3]
    assert _micros(got.where("view_ts IS NOT NULL"), "purchase_ts", "view_ts") == [(week, 0)]


def test_cart_is_left_when_nothing_follows_within_exactly_a_day(spark):
    day = journeys.DAY
    events = _events(spark, ("AddToCart", 0, "a"), ("Purchase", day, "b"), ("AddToCart", day + 1, "c"), ("AddToCart", day + 1, "c"), ("AddToCart", 2 * day + 2, "d"), ("Purchase", 2 * day + 2, "e"))
    assert _micros(journeys.left_carts(events, 3 * day), "added_ts") == [(day + 1,)]


def test_only_lines_that_name_a_wanted_event_are_decoded(spark):
    # Lines made up for the test; the second has the name in another field.
    values = ["(2024-01-01 00:00:01.0,CId1,AddToCart,PId1,1.5)", "(2024-01-01 00:00:01.0,AddToCart,PageView,PId1,1.5)", "(2024-01-01 00:00:01.0,CId1,PageView,PId1,1.5)", None]
    lines = spark.createDataFrame(list(enumerate(values)), "line_id long, value string").selectExpr("*", "timestamp_seconds(1704067201) AS received_at")
    events = journeys.punctual_events(lines, ["AddToCart", "Purchase"])
    assert [r.line_id for r in events.collect()] == [0]
    before_decoding = events._jdf.queryExecution().optimizedPlan().toString().split("Generate ")[-1]
    assert "Contains(value" in before_decoding
