"""Materialising, narrowing, sampling and previewing the landed events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplane.operators.materialize import cache_fully, narrow, partition_sizes
from shoplane.operators.sampling import bernoulli_sample as _bernoulli
from shoplane.operators.sampling import first_n, hash_sample
from shoplane.session import snapshot
from shoplane.sources.tables import load_table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "shop_events")


def full_cache_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache the landed events completely, count them, release the cache; one row: ``rows``."""
    cached, rows = cache_fully(_events(spark, data_dir))
    cached.unpersist()
    return spark.createDataFrame([(rows,)], "rows bigint")


def cached_first_rows(spark: SparkSession, data_dir: str, n: int = 2000) -> DataFrame:
    """Fill the cache with every partition of the events, then preview the first ``n`` by id.

    The preview is read from the cache and stored, and the cache released, so later jobs see the table as it is.
    """
    cached, _ = cache_fully(_events(spark, data_dir))
    preview = snapshot(first_n(cached, n, ["event_id"]))
    cached.unpersist()
    return preview


def checkpointed_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed events stored once in the reliable checkpoint folder, lineage cut."""
    return snapshot(_events(spark, data_dir))


def narrow_partitions(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    """The events in fewer partitions without a shuffle (half of them by default)."""
    e = _events(spark, data_dir)
    if n is None:
        n = max(1, e.rdd.getNumPartitions() // 2)
    return narrow(e, n)


def partition_profile(spark: SparkSession, data_dir: str, partitions: int = 200) -> DataFrame:
    """Rows per partition after hash-partitioning the events by customer id."""
    regrouped = _events(spark, data_dir).select("customer_id").repartition(partitions, "customer_id")
    return partition_sizes(regrouped)


def first_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` events by id."""
    return first_n(_events(spark, data_dir), n, ["event_id"])


FIRST_ROWS_SQL = "SELECT * FROM shop_events ORDER BY event_id LIMIT 20"
FIRST_2000_ROWS_SQL = "SELECT * FROM shop_events ORDER BY event_id LIMIT 2000"
ALL_EVENTS_SQL = "SELECT * FROM shop_events"


def bernoulli_sample(spark: SparkSession, data_dir: str, fraction: float = 0.02) -> DataFrame:
    """About ``fraction`` of the events, each kept independently, different on every run."""
    return _bernoulli(_events(spark, data_dir), fraction)


def repeatable_sample(spark: SparkSession, data_dir: str, fraction: float = 0.02, seed: int = 42) -> DataFrame:
    """``fraction`` of the events chosen by a seeded hash of the id: the same rows on every run."""
    return hash_sample(_events(spark, data_dir), "event_id", fraction, seed)


REPEATABLE_SAMPLE_SQL = """
SELECT * FROM shop_events
WHERE ('0x' || substr(md5('42:sample:' || CAST(event_id AS VARCHAR)), 1, 15))::BIGINT % 10000 < 200
"""
