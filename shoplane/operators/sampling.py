"""Row samples and previews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplane.functions.hashing import seeded_hash

SAMPLE_BUCKETS = 10000


def bernoulli_sample(df: DataFrame, fraction: float, seed: int | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (no replacement)."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def hash_sample(df: DataFrame, key: str, fraction: float, seed: int = 42, tag: str = "sample") -> DataFrame:
    """Keep rows whose seeded key hash falls below ``fraction``: repeatable under any partitioning.

    A row is kept when h mod 10000 < 10000 * fraction, h = MD5('<seed>:<tag>:<key>')
    truncated to 15 hex digits.  The predicate is a plain filter, so it runs
    inside the scan stage and Spark pushes nothing extra.
    """
    h = seeded_hash(seed, tag, key)
    return df.filter(F.pmod(h, F.lit(SAMPLE_BUCKETS)) < F.lit(SAMPLE_BUCKETS * fraction))


def first_n(df: DataFrame, n: int, order_by: list[Column | str]) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a top-k, merged from per-partition top-k)."""
    return df.orderBy(*order_by).limit(n)
