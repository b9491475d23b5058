"""The consumer's start time, kept across restarts.

Elapsed time is measured from the job's first start.  The start instant is
stored next to the query checkpoint the first time the job runs and read back
on every restart, so stamped values keep growing instead of starting over.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def first_start_ms(spark: SparkSession, state_dir: str) -> int:
    path = f"{state_dir.rstrip('/')}/first_start"
    try:
        return int(spark.read.schema("start_ms bigint").json(path).first()["start_ms"])
    except (AnalysisException, TypeError):
        now = int(time.time() * 1000)
        spark.createDataFrame([(now,)], "start_ms bigint").coalesce(1).write.mode("errorifexists").json(path)
        return now


def elapsed_ms(start_ms: int) -> Column:
    """Milliseconds from ``start_ms`` to the current micro-batch (one value per batch)."""
    return (F.unix_millis(F.current_timestamp()) - F.lit(start_ms)).cast("double")
