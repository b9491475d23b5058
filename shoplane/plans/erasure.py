"""Erasing customers from everything held about them: the raw feed, the landed events and their attributes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.session import use_utc, work_dir
from shoplane.sources.tables import load_table, table_path


def names_customer(value: Column | str, customers: Sequence[str]) -> Column:
    """Whether a wire line, readable or not, has one of these ids as a field."""
    text = F.col(value) if isinstance(value, str) else value
    fields = F.split(F.btrim(text, F.lit("()")), ",")
    return F.coalesce(F.arrays_overlap(fields, F.array(*map(F.lit, customers))), F.lit(False))


def split_by_customer(spark: SparkSession, data_dir: str, customers: Sequence[str]) -> dict[str, tuple[DataFrame, DataFrame]]:
    """For each table its rows about the customers and all its other rows."""
    lines, events, attrs = (load_table(spark, data_dir, name) for name in ("event_lines", "shop_events", "event_attrs"))
    named = names_customer("value", customers)
    theirs = F.coalesce(F.col("customer_id").isin(list(customers)), F.lit(False))
    ids = events.where(theirs).select("event_id")
    return {
        "event_lines": (lines.where(named), lines.where(~named)),
        "shop_events": (events.where(theirs), events.where(~theirs)),
        "event_attrs": (attrs.join(ids, "event_id", "left_semi"), attrs.join(ids, "event_id", "left_anti")),
    }


def customer_erasure(spark: SparkSession, data_dir: str, customers: Sequence[str] = ("CId100",), target: str | None = None) -> DataFrame:
    """Write copies of the three tables without the customers to the folder ``target``, and account for every row.

    Ids compare exactly.  Attribute documents go with their event.  The rows
    erased are counted apart from the rows left, which are read back from the
    copies, so that the two adding up to all rows is a check.  The copies have
    the layout of ``data_dir``: other jobs, this one too, can read them.
    """
    use_utc(spark)
    path = target or work_dir(spark, "without_customers")
    counts = []
    for name, (erased, left) in split_by_customer(spark, data_dir, customers).items():
        left.write.parquet(table_path(path, name))
        for part, rows in (("rows_before", load_table(spark, data_dir, name)), ("rows_erased", erased), ("rows_left", load_table(spark, path, name))):
            counts.append(rows.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), F.lit(part).alias("part"), "n"))
    every = reduce(DataFrame.unionByName, counts)
    columns = [F.sum(F.when(F.col("part") == c, F.col("n"))).alias(c) for c in ("rows_before", "rows_erased", "rows_left")]
    return every.groupBy("table_name").agg(*columns)


CUSTOMER_ERASURE_SQL = """
WITH marked AS (
  SELECT 'event_lines' AS table_name, list_contains(string_split(trim(value, '()'), ','), 'CId100') AS gone FROM event_lines
  UNION ALL SELECT 'shop_events', customer_id = 'CId100' FROM shop_events
  UNION ALL SELECT 'event_attrs', event_id IN (SELECT event_id FROM shop_events WHERE customer_id = 'CId100') FROM event_attrs)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (WHERE gone) AS rows_erased, count(*) FILTER (WHERE NOT gone) AS rows_left
FROM marked GROUP BY table_name
"""
