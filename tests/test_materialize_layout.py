import os

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplane.operators.layout import audit_layout, write_partitioned
from shoplane.plans import layout, materialize
from tests.oracle import assert_same


def _storage(spark):
    return [(i.numCachedPartitions(), i.numPartitions()) for i in spark.sparkContext._jsc.sc().getRDDStorageInfo()]


def test_cached_first_rows_releases_cache(spark, sf001):
    spark.catalog.clearCache()
    out = materialize.cached_first_rows(spark, sf001)
    assert all(c == 0 for c, _ in _storage(spark))
    ids = [r.event_id for r in out.collect()]
    assert len(ids) == 2000 and ids == sorted(ids)


def _partition_of_call():
    return str(TaskContext.get().partitionId())


def test_samples(spark, sf001):
    s = materialize.bernoulli_sample(spark, sf001).count()
    assert abs(s - 200) <= 4 * (10000 * 0.02 * 0.98) ** 0.5 + 1
    assert_same(materialize.repeatable_sample(spark, sf001), sf001, materialize.REPEATABLE_SAMPLE_SQL)
    assert_same(materialize.first_rows(spark, sf001), sf001, materialize.FIRST_ROWS_SQL)


def test_partition_profile_and_narrow(spark, sf001):
    prof = materialize.partition_profile(spark, sf001).collect()
    assert sum(r.rows for r in prof) == 10000 and all(0 <= r.partition_id < 200 for r in prof)
    n = materialize.narrow_partitions(spark, sf001, 1)
    assert n.rdd.getNumPartitions() == 1 and n.count() == 10000
    assert "Exchange" not in n._jdf.queryExecution().executedPlan().toString()


def _data_files(path):
    counts = {}
    for root, _dirs, files in os.walk(path):
        key = os.path.basename(root)
        n = sum(1 for f in files if f.startswith("part-"))
        if n:
            counts[key] = n
    return counts


def test_event_writes(spark, sf001, tmp_path):
    plain = layout.partitioned_event_write(spark, sf001, str(tmp_path / "plain"))
    assert_same(plain, sf001, layout.BUCKETED_EVENTS_SQL)
    clustered = layout.clustered_event_write(spark, sf001, str(tmp_path / "clustered"))
    assert_same(clustered, sf001, layout.BUCKETED_EVENTS_SQL)
    assert set(_data_files(str(tmp_path / "clustered")).values()) == {1}
    assert_same(layout.write_layout_audit(spark, sf001, str(tmp_path / "audit")), sf001, layout.BUCKET_ROWS_ONE_FILE_SQL)
    assert_same(layout.small_file_compaction(spark, sf001, str(tmp_path / "compact")), sf001, layout.BUCKET_ROWS_ONE_FILE_SQL)
    # Overwrite replaces the whole dataset.
    small = spark.range(5).withColumn("pmod", F.lit(99).cast("bigint"))
    write_partitioned(small, str(tmp_path / "clustered"), ["pmod"])
    assert [r.pmod for r in audit_layout(spark, str(tmp_path / "clustered"), ["pmod"]).collect()] == [99]


def test_daily_write_caps_files(spark, sf001, tmp_path):
    out = layout.daily_event_write(spark, sf001, str(tmp_path / "daily"), max_rows_per_file=100)
    rows = out.collect()
    assert sum(r.rows for r in rows) == 10000
    assert any(r.event_date is None for r in rows)
    for r in rows:
        assert r.data_files >= -(-r.rows // 100)
    back = spark.read.parquet(str(tmp_path / "daily"))
    assert back.count() == 10000 and back.select("event_id").distinct().count() == 10000


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_listing_reports(spark, data_root, which):
    d = f"{data_root}/{which}"
    assert_same(layout.file_listing_report(spark, d), d, layout.FILE_LISTING_REPORT_SQL)
    assert_same(layout.small_file_candidates(spark, d), d, layout.SMALL_FILE_CANDIDATES_SQL)
    assert_same(layout.bucket_key(spark, d), d, layout.BUCKET_KEY_SQL)
