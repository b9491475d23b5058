"""Tables stored in the same buckets, so that they join without moving their rows.

A bucketed table keeps the hash of its key in its layout.  Two tables with the
same key and number of buckets can be joined bucket by bucket, by reports that
run again and again, without the shuffle that each join would otherwise need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoplane.session import work_dir


def store_in_buckets(df: DataFrame, key: str, buckets: int, name: str, target: str | None = None) -> DataFrame:
    """Store ``df`` in ``buckets`` buckets of ``key``, each sorted, and read it back with that layout.

    The files lie in ``target`` (by default a new work folder); the session's
    catalog holds the layout under the folder's name.
    """
    spark = df.sparkSession
    path = target or work_dir(spark, name)
    table = "".join(c if c.isalnum() else "_" for c in path.rstrip("/").rpartition("/")[2])
    stored = df.repartition(buckets, key).write.mode("overwrite").option("path", path)
    stored.bucketBy(buckets, key).sortBy(key).saveAsTable(table)
    return spark.table(table)
