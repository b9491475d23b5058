"""Jobs over tables that are folders of several part files."""

import os

import pytest
from pyspark.sql import functions as F

from shoplane.functions.folding import fold_text
from shoplane.functions.wire import decode_lines
from shoplane.operators.merge import merge_into, read_merged
from shoplane.plans import feed, layout
from shoplane.sources.tables import load_table
from shoplane.streaming.sinks import run
from shoplane.streaming.synthetic import synthetic_event_stream

DOC = "sku string, qty int, cents int, coupon string"


@pytest.fixture(scope="module")
def parted(spark, sf0001, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("parted"))
    for name in ("event_lines", "shop_events"):
        load_table(spark, sf0001, name).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


def test_synthetic_stream_follows_arrivals(spark, parted, tmp_path):
    source, target = str(tmp_path / "source"), str(tmp_path / "out")
    ids = load_table(spark, parted, "shop_events")
    ids.where("event_id % 2 = 0").write.parquet(f"{source}/shop_events.parquet")
    first = synthetic_event_stream(spark, source, rows_per_batch=100, target=target).count()
    ids.where("event_id % 2 <> 0").write.parquet(f"{source}/shop_events.later.parquet")
    both = synthetic_event_stream(spark, source, rows_per_batch=100, target=target)
    assert (first, both.count(), both.select("event_id").distinct().count()) == (ids.where("event_id % 2 = 0").count(), ids.count(), ids.count())


def test_strict_decoding_fails_whatever_is_read(spark, parted):
    strict = decode_lines(load_table(spark, parted, "event_lines"), on_error="fail")
    for read in (strict.count, strict.select("line_id").collect):
        with pytest.raises(Exception, match="undecodable wire line"):
            read()


def test_merge_keeps_the_bucket_count_of_its_table(spark, tmp_path):
    target = str(tmp_path / "merged")
    rows = spark.range(100).select(F.col("id").alias("k"), F.col("id").alias("v"))
    merge_into(spark, rows, target, ["k"], F.max(F.struct("v")), buckets=8)
    merge_into(spark, rows, target, ["k"], F.max(F.struct("v")), buckets=16)
    assert read_merged(spark, target, ["k", "v"]).count() == 100
    assert len([d for d in os.listdir(target) if d.startswith("_bucket")]) <= 8


def test_customer_id_folding(spark, parted):
    # Look-alike ids made up for the test.
    assert {fold_text(t) for t in ("CId12", "cid12", " CId12", "Cİd12", "CId１２")} == {"cid12"}
    got = feed.customer_id_folding(spark, parted)
    accepted = decode_lines(load_table(spark, parted, "event_lines")).where("error is null").count()
    assert got.agg(F.sum("lines")).first()[0] == accepted
    assert got.where("spellings > 1").count() > 0


def files_by_bucket(folder) -> set[int]:
    return {len([f for f in os.listdir(os.path.join(folder, d)) if f.startswith("part-")]) for d in os.listdir(folder) if "=" in d}


def test_clustering_and_compaction_leave_one_file_for_each_bucket(spark, parted, tmp_path):
    layout.partitioned_event_write(spark, parted, str(tmp_path / "plain"))
    assert max(files_by_bucket(tmp_path / "plain")) > 1
    layout.clustered_event_write(spark, parted, str(tmp_path / "clustered"))
    assert files_by_bucket(tmp_path / "clustered") == {1}
    layout.small_file_compaction(spark, parted, str(tmp_path / "compacted"))
    assert max(files_by_bucket(tmp_path / "compacted" / "snap_1")) > 1
    assert files_by_bucket(tmp_path / "compacted" / "snap_2") == {1}


def test_accepted_and_quarantined_lines_cover_each_line_once(spark, parted, tmp_path):
    quarantine = str(tmp_path / "quarantine")
    feed.event_line_rejects(spark, parted, quarantine)
    accepted = feed.event_line_decode(spark, parted).where("error is null").select("line_id")
    ids = accepted.union(spark.read.parquet(quarantine).select("line_id"))
    every = load_table(spark, parted, "event_lines").select("line_id")
    assert ids.exceptAll(every).count() == every.exceptAll(ids).count() == 0


def test_merging_leaves_no_staged_copy(spark, tmp_path):
    from shoplane.session import checkpoint_root

    rows = spark.range(10).select(F.col("id").alias("k"), F.col("id").alias("v"))
    for _ in range(2):
        merge_into(spark, rows, str(tmp_path / "merged"), ["k"], F.max(F.struct("v")), buckets=2)
    work = os.path.join(checkpoint_root(spark).removeprefix("file:"), "shoplane")
    assert not os.path.isdir(work) or not [d for d in os.listdir(work) if d.startswith("merge-")]
