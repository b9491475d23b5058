import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shoplane.operators.merge import merge_into, read_merged
from shoplane.plans import activity, layout
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_active_customers_within_error_for_any_range(spark, data_root, which, tmp_path):
    d = f"{data_root}/{which}"
    seen = defaultdict(set)
    for day, customer in duck(d).execute("SELECT CAST(timezone('UTC', ts) AS DATE), customer_id FROM shop_events WHERE ts IS NOT NULL").fetchall():
        seen[day].add(customer)

    def exact(first, last):
        return len(set().union(*(c for day, c in seen.items() if first <= day <= last)))

    def close(estimate, count):
        return abs(estimate - count) <= 0.05 * count + 2

    target = str(tmp_path / "days")
    rows = activity.rolling_active_customers(spark, d, target).collect()
    assert {r["activity_date"] for r in rows} == set(seen)
    for r in rows:
        for n in activity.SPANS:
            assert close(r[f"customers_{n}d"], exact(r["activity_date"] - dt.timedelta(n - 1), r["activity_date"]))
    days = activity.read_days(spark, target)
    first, last = min(seen) + dt.timedelta(3), max(seen) - dt.timedelta(5)
    assert close(activity.active_customers(days, first, last), exact(first, last))
    assert activity.active_customers(days, dt.date(1999, 1, 1), dt.date(1999, 1, 2)) == 0
    # Adding the same events again counts nobody twice; merged sketches may round differently.
    before = {r["activity_date"]: r["customers_28d"] for r in rows}
    again = {r["activity_date"]: r["customers_28d"] for r in activity.rolling_active_customers(spark, d, target).collect()}
    assert set(again) == set(before) and all(abs(again[day] - n) <= 0.01 * n for day, n in before.items())


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_files_are_narrow_in_both_columns(spark, data_root, which, tmp_path):
    d = f"{data_root}/{which}"
    target = str(tmp_path / "events")
    written = layout.two_way_clustered_write(spark, d, target)
    assert_same(written.drop("file"), d, "SELECT event_id, ts, customer_id, event_type, product_id, price FROM shop_events")
    files = defaultdict(list)
    for r in written.collect():
        files[r["file"]].append((r["customer_id"], r["ts"].date() if r["ts"] else None))
    assert len(files) >= 16
    total = sum(map(len, files.values()))
    for column in (0, 1):
        spans = [(min(v), max(v), len(rows)) for rows in files.values() if (v := [r[column] for r in rows if r[column] is not None])]
        values = {r[column] for rows in files.values() for r in rows} - {None}
        read = [sum(n for low, high, n in spans if low <= v <= high) / total for v in values]
        assert sum(read) / len(read) < 0.3
    # Writing again replaces the data set.
    assert layout.two_way_clustered_write(spark, d, target, files=20).count() == total


@pytest.mark.parametrize("which", ["sf0.001", "sf0.01", "odd"])
def test_cleanup_plan_matches_sql(spark, data_root, which):
    d = f"{data_root}/{which}"
    assert_same(layout.snapshot_cleanup_plan(spark, d), d, layout.SNAPSHOT_CLEANUP_PLAN_SQL)


def test_large_buckets_are_written_by_several_tasks(spark, tmp_path):
    target, size = str(tmp_path / "merged"), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    rows = spark.range(200_000, numPartitions=8).select("id", F.sha2(F.col("id").cast("string"), 256).alias("v"))
    spark.conf.set(size, "256k")
    try:
        merge_into(spark, rows, target, ["id"], F.max(F.struct("v")), buckets=2)
        assert sum(f.startswith("part-") for _, _, files in os.walk(target) for f in files) > 2
        merge_into(spark, rows.where("id < 10").withColumn("v", F.lit("z")), target, ["id"], F.max(F.struct("v")))
    finally:
        spark.conf.unset(size)
    merged = read_merged(spark, target, ["id", "v"])
    assert merged.count() == merged.select("id").distinct().count() == 200_000 and merged.where("v = 'z'").count() == 10
