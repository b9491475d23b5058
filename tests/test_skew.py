import os

from pyspark.sql import functions as F

from shoplane.operators.layout import write_partitioned
from shoplane.operators.numbering import sequence_numbers, sorted_layout


def _skewed(spark, n=30000):
    # A third of the rows belong to one key; the rest spread over 500 keys.
    return spark.range(n).select(
        F.col("id"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 500).cast("string"))).alias("key"),
        (F.col("id") % 97).alias("t"),
    )


def test_hot_group_spans_several_partitions(spark):
    df = _skewed(spark)
    laid = sorted_layout(df, [F.col("key").asc(), F.col("t").asc(), F.col("id").asc()], num_partitions=12)
    hot_parts = laid.filter(F.col("key") == "hot").select("_pid").distinct().count()
    biggest = laid.groupBy("_pid").count().agg(F.max("count")).first()[0]
    assert hot_parts >= 3
    assert biggest < 10000
    numbered = sequence_numbers(df, [F.col("t").asc(), F.col("id").asc()], partition_by=["key"], name="seq",
                                total_name="n", num_partitions=12)
    hot = numbered.filter(F.col("key") == "hot")
    assert hot.agg(F.min("seq"), F.max("seq"), F.countDistinct("seq"), F.max("n")).first() == (1, 10000, 10000, 10000)


def test_rebalanced_write_splits_hot_value(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    try:
        df = _skewed(spark).repartition(8)
        path = str(tmp_path / "out")
        write_partitioned(df, path, ["key"], cluster="rebalance")
        hot_files = [f for f in os.listdir(os.path.join(path, "key=hot")) if f.startswith("part-")]
        assert len(hot_files) > 1
        assert spark.read.parquet(path).count() == 30000
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
