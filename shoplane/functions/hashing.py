"""Seeded, partitioning-independent row hashes.

``h(seed, tag, id)`` is the first 15 hex digits of MD5('<seed>:<tag>:<id>')
read as a non-negative 60-bit integer.  It depends only on the row's id, so
samples and synthetic values do not change when the data is repartitioned,
unlike ``rand(seed)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, tag: str, key: Column | str) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:{tag}:"), k.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")
