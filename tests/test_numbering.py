import pytest
from pyspark.sql import functions as F

from shoplane.operators.numbering import sequence_numbers
from shoplane.plans import numbering
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_row_numbers_match_sql(spark, data_root, which):
    data_dir = f"{data_root}/{which}"
    assert_same(numbering.global_row_number(spark, data_dir), data_dir, numbering.ROW_NUMBER_SQL)
    assert_same(numbering.parallel_row_number(spark, data_dir), data_dir, numbering.ROW_NUMBER_SQL)
    assert_same(numbering.per_customer_sequence(spark, data_dir), data_dir, numbering.PER_CUSTOMER_SEQUENCE_SQL)


def test_no_single_partition_exchange(spark, sf001):
    plan = numbering.parallel_row_number(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan


def test_numbering_ignores_input_partitioning_and_ties(spark):
    # Many rows share one order value and one group holds most rows.
    rows = [(i, i % 3, "hot" if i % 10 else f"k{i % 7}") for i in range(5000)]
    df = spark.createDataFrame(rows, "id long, t int, g string")
    for parts in (1, 7, 23):
        shaped = df.repartition(parts)
        got = sequence_numbers(shaped, [F.col("t"), F.col("id")], name="rn", num_partitions=5)
        expected = {r[0]: i + 1 for i, r in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
        assert {r.id: r.rn for r in got.collect()} == expected
        grouped = sequence_numbers(shaped, [F.col("t"), F.col("id")], partition_by=["g"], name="rn",
                                   total_name="n", num_partitions=6)
        seen = {}
        for r in sorted(rows, key=lambda r: (r[2], r[1], r[0])):
            seen.setdefault(r[2], []).append(r[0])
        want = {i: (pos + 1, len(ids)) for ids in seen.values() for pos, i in enumerate(ids)}
        assert {r.id: (r.rn, r.n) for r in grouped.collect()} == want


def test_unique_ids_distinct(spark, sf001):
    df = numbering.unique_row_ids(spark, sf001)
    assert df.select("row_uid").distinct().count() == df.count()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
