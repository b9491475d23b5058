import os

import pytest
from pyspark.sql import functions as F

from shoplane.operators.scores import rank_score, values_at
from shoplane.plans import erasure, sales_book, shop
from shoplane.sources.tables import load_table
from tests.oracle import assert_same


def modified(folder) -> dict[str, int]:
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, files in os.walk(folder) for f in files if f.startswith("part-")}


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_sales_book_by_arrival_day(spark, data_root, which, tmp_path):
    d, book = f"{data_root}/{which}", str(tmp_path / "book")
    assert_same(sales_book.daily_sales_book(spark, d, book), d, sales_book.DAILY_SALES_BOOK_SQL)
    # A day taken in again, and all lines at once, change no row and no file.
    files, lines = modified(book), load_table(spark, d, "event_lines")
    assert files and sales_book.take_in(lines.where("received_at < '2024-01-03'"), book) == sales_book.take_in(lines, book) == []
    assert modified(book) == files


def test_only_days_with_new_purchases_are_restated(spark, tmp_path):
    # Lines made up for the test.
    book = str(tmp_path / "book")

    def arrive(day: int, *lines: tuple[str, str, str]) -> list[str]:
        rows = [(f"({at},CId1,{kind},PId1,{price})", day) for at, kind, price in lines]
        df = spark.createDataFrame(rows, "value string, day int")
        return sales_book.take_in(df.select("value", F.make_timestamp(F.lit(2024), F.lit(1), "day", F.lit(9), F.lit(0), F.lit(0)).alias("received_at")), book)

    first = ("2024-01-01 08:00:00.0", "Purchase", "1.005")
    assert arrive(1, first, first, ("2024-01-01 08:00:01.0", "PageView", "5.0")) == ["2024-01-01"]
    assert arrive(2, first, ("2024-01-02 08:00:00.0", "Purchase", "NaN"), ("never", "Purchase", "2.0")) == ["2024-01-02", "unknown"]
    assert arrive(3, ("2024-01-01 09:00:00.0", "Purchase", "3.0"), ("2024-01-02 08:00:00.0", "Purchase", "NaN")) == ["2024-01-01"]
    rows = {str(r["sales_date"]): (r["purchases"], float(r["revenue"]), float(r["late_revenue"]), r["last_change"].day) for r in sales_book.read_book(spark, book).collect()}
    assert rows == {"2024-01-01": (2, 4.01, 3.0, 3), "2024-01-02": (1, 0.0, 0.0, 2), "None": (1, 2.0, 0.0, 2)}


def test_a_run_that_stopped_between_both_tables_is_mended(spark, tmp_path, monkeypatch):
    # A line made up for the test.
    book = str(tmp_path / "book")
    line = spark.sql("SELECT '(2024-01-01 08:00:00.0,CId1,Purchase,PId1,2.5)' AS value, timestamp '2024-01-01 09:00:00' AS received_at")
    with monkeypatch.context() as stopped:
        stopped.setattr(sales_book, "_count", lambda purchases: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            sales_book.take_in(line, book)
    assert sales_book.read_book(spark, book).count() == 0
    assert sales_book.take_in(line, book) == ["2024-01-01"] and sales_book.take_in(line, book) == []
    assert [r["purchases"] for r in sales_book.read_book(spark, book).collect()] == [1]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_erasure_accounts_for_every_row(spark, data_root, which, tmp_path):
    d, once, twice = f"{data_root}/{which}", str(tmp_path / "once"), str(tmp_path / "twice")
    assert_same(erasure.customer_erasure(spark, d, target=once), d, erasure.CUSTOMER_ERASURE_SQL)
    again = erasure.customer_erasure(spark, once, target=twice).collect()
    assert len(again) == 3 and all(r["rows_erased"] == 0 and r["rows_left"] == r["rows_before"] for r in again)
    for name in ("event_lines", "shop_events", "event_attrs"):
        left = load_table(spark, once, name)
        assert left.exceptAll(load_table(spark, d, name)).isEmpty()


def test_lines_that_name_a_customer(spark):
    # Lines made up for the test.
    lines = {"(t,CId1,x,y,1)": True, "((CId1": True, "a,CId1)),": False, "CId1))": True, "(t,CId11,x)": False, "(t, CId1,x)": False, "": False, None: False}
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    assert [r[0] for r in df.select(erasure.names_customer("value", ["CId1", "CId2"])).collect()] == list(lines.values())


@pytest.mark.parametrize("which", ["sf0.001", "sf0.01", "odd"])
def test_segments_match_sql(spark, data_root, which):
    d = f"{data_root}/{which}"
    assert_same(shop.customer_segments(spark, d), d, shop.CUSTOMER_SEGMENTS_SQL)


@pytest.mark.parametrize("partitions", [None, 7])
def test_scores_with_ties(spark, partitions):
    for values in ([1] * 9, [3, 1, 2], list(range(23)) + [5] * 40, [7]):
        df = spark.createDataFrame([(v,) for v in values], "v int")
        places = sorted({1, len(values), (len(values) + 1) // 2})
        assert values_at(df, F.col("v"), places, partitions) == [sorted(values)[p - 1] for p in places]
        got = df.select("v", rank_score(df, F.col("v"), len(values), 5, partitions).alias("s")).collect()
        assert all(r["s"] == 1 + 5 * sum(v < r["v"] for v in values) // len(values) for r in got)
