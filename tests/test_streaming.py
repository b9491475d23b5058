import pytest

from shoplane.plans import feed


def _same_rows(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_synthetic_stream_and_round_trip(spark, sf0001, tmp_path):
    from shoplane.plans import synthetic
    from shoplane.streaming import synthetic as ssyn

    want = synthetic.synthetic_events(spark, sf0001)
    target = str(tmp_path / "syn")
    got = ssyn.synthetic_event_stream(spark, sf0001, rows_per_batch=250, target=target)
    _same_rows(got, want)
    again = ssyn.synthetic_event_stream(spark, sf0001, rows_per_batch=250, target=target)
    _same_rows(again, want)
    rt_target = str(tmp_path / "rt")
    _same_rows(ssyn.synthetic_feed_roundtrip(spark, sf0001, target=rt_target), want)
    _same_rows(ssyn.synthetic_feed_roundtrip(spark, sf0001, target=rt_target), want)


def _split_table(src_dir, dst_dir, name, key):
    import duckdb

    con = duckdb.connect()
    src = f"{src_dir}/{name}.parquet"
    mid = con.execute(f"SELECT median({key}) FROM read_parquet('{src}')").fetchone()[0]
    con.execute(f"COPY (SELECT * FROM read_parquet('{src}') WHERE {key} <= {mid}) TO '{dst_dir}/{name}.parquet' (FORMAT PARQUET)")
    return lambda: con.execute(
        f"COPY (SELECT * FROM read_parquet('{src}') WHERE {key} > {mid}) TO '{dst_dir}/{name}.0002.parquet' (FORMAT PARQUET)")


def test_line_stream_to_console_and_memory(spark, tmp_path):
    from shoplane.functions.wire import decode_lines
    from shoplane.sources.lines import line_stream
    from shoplane.streaming.sinks import start_stream

    folder = tmp_path / "lines"
    folder.mkdir()
    (folder / "a.txt").write_text("(2024-01-15 10:20:30.123,CId7,Purchase,PId42,19.99)\nbad line\n")
    decoded = decode_lines(line_stream(spark, str(folder)))
    q = start_stream(decoded, "memory", "update", str(tmp_path / "ck"), {"availableNow": True}, queryName="decoded_lines")
    q.awaitTermination()
    rows = {r.value: r for r in spark.sql("SELECT * FROM decoded_lines").collect()}
    assert rows["bad line"].error == "field_count" and rows["(2024-01-15 10:20:30.123,CId7,Purchase,PId42,19.99)"].price == 19.99


def test_synthetic_stream_repeats_nothing_after_a_lost_commit(spark, sf0001, tmp_path):
    from shoplane.streaming.synthetic import synthetic_event_stream

    target = tmp_path / "syn"
    first = synthetic_event_stream(spark, sf0001, rows_per_batch=300, target=str(target)).count()
    # As after a stop between writing the arrivals and recording them.
    for name in ("0", ".0.crc"):
        (target / "arrivals" / "commits" / name).unlink(missing_ok=True)
    again = synthetic_event_stream(spark, sf0001, rows_per_batch=300, target=str(target))
    assert again.count() == first == again.select("event_id").distinct().count()


def test_synthetic_stream_stops_when_arrivals_fail(spark, tmp_path):
    from shoplane.streaming.synthetic import synthetic_event_stream

    (tmp_path / "shop_events.parquet").write_bytes(b"no parquet file")
    with pytest.raises(Exception, match="shop_events"):
        synthetic_event_stream(spark, str(tmp_path), target=str(tmp_path / "syn"), stop_when_done=False)
