import pytest
from pyspark.sql import functions as F

from shoplane.operators import pairs
from shoplane.operators.carry import sessions, with_latest_before
from shoplane.plans import journeys
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("partitions", [None, 37])
def test_sessions_match_sql_with_hot_customers_split(spark, data_root, which, partitions):
    d = f"{data_root}/{which}"
    assert_same(journeys.customer_sessions(spark, d, num_partitions=partitions), d, journeys.CUSTOMER_SESSIONS_SQL)


def test_sessions_that_cross_many_partitions(spark):
    # Key 1 has one long session over all partitions, key 2 only pairs, key null a single row.
    rows = [(1, i * 10.0) for i in range(2000)] + [(2, i * 100.0 + j) for i in range(300) for j in (0, 10)] + [(None, 5.0), (1, None)]
    df = spark.createDataFrame(rows, "k int, s double").withColumn("ts", F.timestamp_micros((F.col("s") * 1_000_000).cast("bigint")))
    got = {r["k"]: r for r in sessions(df, "k", "ts", 10, {}, 16).groupBy("k").agg(F.count("*").alias("n"), F.sum("events").alias("events")).collect()}
    assert (got[1]["n"], got[1]["events"]) == (1, 2000) and (got[2]["n"], got[2]["events"]) == (300, 600) and got[None]["n"] == 1
    assert sessions(df.limit(0), "k", "ts", 10, {}).count() == 0


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("partitions", [None, 37])
def test_last_seen_price_matches_sql(spark, data_root, which, partitions):
    d = f"{data_root}/{which}"
    assert_same(journeys.last_seen_price(spark, d, num_partitions=partitions), d, journeys.LAST_SEEN_PRICE_SQL)


def test_latest_before_in_one_large_group(spark):
    # One product; every third time occurs twice, and the greater id counts.
    rows = [(i, "p", i - i % 3 % 2, float(i)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id int, k string, s int, v double").withColumn("ts", F.timestamp_seconds("s"))
    latest = {}
    for i, _, s, v in rows:
        latest[s] = max(latest.get(s, (-1, 0.0)), (i, v))
    times = sorted(latest)
    want = {s: latest[before][1] for before, s in zip(times, times[1:], strict=False)}
    got = with_latest_before(df, "k", "ts", "id", {"last": "v"}, 23).collect()
    assert len(got) == len(rows) and all(r["last"] == want.get(r["s"]) for r in got)


@pytest.mark.parametrize("which", ["sf0.001", "sf0.01", "odd"])
def test_pairs_match_sql(spark, data_root, which):
    d = f"{data_root}/{which}"
    assert_same(journeys.products_bought_together(spark, d), d, journeys.PRODUCTS_BOUGHT_TOGETHER_SQL)


def test_pairs_of_rare_items_are_never_formed(spark, monkeypatch):
    # Three items that all groups share, and many that only one very large group has.
    rows = [(g, f"common{i}") for g in range(50) for i in range(3)] + [(0, f"rare{i}") for i in range(3000)] + [(1, None), (None, "common0")]
    formed = []
    count = pairs._pair_counts
    monkeypatch.setattr(pairs, "_pair_counts", lambda members: formed.append(members.select("item").distinct().count()) or count(members))
    monkeypatch.setattr(pairs, "SHARE", 20)
    got = pairs.top_pairs(spark.createDataFrame(rows + rows, "g int, i string"), "g", "i", 3).collect()
    assert sorted((r["a"], r["b"], r["groups"], r["lift"]) for r in got) == [(f"common{a}", f"common{b}", 50, 1.0) for a, b in ((0, 1), (0, 2), (1, 2))]
    assert formed == [pairs.FIRST_ITEMS, 3]
