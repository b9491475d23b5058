"""Synthetic events and wire-line exports.

The generator replaces the socket producer: instead of one random event
every few seconds from a single thread, any number of reproducible events
are projected in parallel from ids.  Exported lines are plain text files,
one line per event, that a line stream (``readStream.text``) can consume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.functions.wire import encode_line
from shoplane.session import use_utc, work_dir
from shoplane.sources.synthetic import generate_events, synthetic_events_sql
from shoplane.sources.tables import load_table


def _ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "shop_events").select("event_id")


def synthetic_events(spark: SparkSession, data_dir: str, seed: int = 42, target: str | None = None) -> DataFrame:
    """One stand-in event per event id of ``shop_events``; written to ``target`` when given."""
    use_utc(spark)
    events = generate_events(_ids(spark, data_dir), seed=seed)
    if target:
        events.write.mode("overwrite").parquet(target)
        return spark.read.parquet(target)
    return events


SYNTHETIC_EVENTS_SQL = synthetic_events_sql(42)


def write_lines(df: DataFrame, folder: str, line_col: str = "line") -> None:
    """Write the non-null lines of ``df`` as text files in ``folder`` (no header, one per row)."""
    df.filter(F.col(line_col).isNotNull()).select(line_col).write.mode("overwrite").text(folder)


def encode_events(df: DataFrame) -> DataFrame:
    """``event_id`` and the event's wire line (null when it cannot be encoded)."""
    return df.select("event_id", encode_line().alias("line"))


def synthetic_line_feed(spark: SparkSession, data_dir: str, seed: int = 42, target: str | None = None) -> DataFrame:
    """Stand-in events as wire lines, written as text files a line stream can read."""
    use_utc(spark)
    folder = target or work_dir(spark, "synthetic_line_feed")
    lines = encode_events(generate_events(_ids(spark, data_dir), seed=seed))
    write_lines(lines, folder)
    return lines


def event_line_export(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The landed events encoded as wire lines; encodable ones are written as text files.

    Events without an event time, or with ',', CR or LF in a text field, have
    a null line and are not written.
    """
    use_utc(spark)
    folder = target or work_dir(spark, "event_line_export")
    lines = encode_events(load_table(spark, data_dir, "shop_events"))
    write_lines(lines, folder)
    return lines


def price_text_sql(x: str) -> str:
    """DuckDB expression: the shortest round-trip text of DOUBLE ``x`` in the wire format's layout.

    DuckDB already prints the shortest digits; they are laid out plain from
    0.001 up to 10^7 and as ``d.ddd`` E exponent otherwise.
    """
    s = f"CAST(abs({x}) AS VARCHAR)"
    mant = f"split_part({s}, 'e', 1)"
    ip, frac = f"split_part({s}, '.', 1)", f"split_part({s}, '.', 2)"
    digits = (
        f"rtrim(CASE WHEN contains({s}, 'e') THEN replace({mant}, '.', '') "
        f"WHEN {ip} <> '0' THEN {ip} || {frac} ELSE ltrim({frac}, '0') END, '0')"
    )
    exponent = (
        f"CASE WHEN contains({s}, 'e') THEN CAST(split_part({s}, 'e', 2) AS INTEGER) "
        f"WHEN {ip} <> '0' THEN length({ip}) - 1 "
        f"ELSE -(length({frac}) - length(ltrim({frac}, '0')) + 1) END"
    )
    sci = (
        f"CASE WHEN {x} < 0 THEN '-' ELSE '' END || substr({digits}, 1, 1) || '.' || "
        f"CASE WHEN length({digits}) > 1 THEN substr({digits}, 2) ELSE '0' END || 'E' || CAST({exponent} AS VARCHAR)"
    )
    return (
        f"CASE WHEN {x} IS NULL THEN NULL WHEN isnan({x}) THEN 'NaN' "
        f"WHEN {x} = 'infinity'::DOUBLE THEN 'Infinity' WHEN {x} = '-infinity'::DOUBLE THEN '-Infinity' "
        f"WHEN {x} = 0 THEN CAST({x} AS VARCHAR) "
        f"WHEN abs({x}) >= 0.001 AND abs({x}) < 10000000 THEN CAST({x} AS VARCHAR) ELSE {sci} END"
    )


def wire_line_sql(source: str) -> str:
    """DuckDB statement: ``event_id`` and the wire line of each row of ``source``."""
    ts_text = (
        "regexp_replace(strftime(timezone('UTC', ts), '%Y-%m-%d %H:%M:%S.%g'), '(\\.[0-9]*?[0-9])0+$', '\\1')"
    )
    bad = "'[,\\r\\n]'"
    return f"""
SELECT event_id,
  CASE WHEN ts IS NOT NULL AND price IS NOT NULL
        AND NOT regexp_matches(customer_id, {bad}) AND NOT regexp_matches(event_type, {bad})
        AND NOT regexp_matches(product_id, {bad})
       THEN '(' || {ts_text} || ',' || customer_id || ',' || event_type || ',' || product_id || ','
            || {price_text_sql('price')} || ')' END AS line
FROM ({source})
"""


SYNTHETIC_LINE_FEED_SQL = wire_line_sql(SYNTHETIC_EVENTS_SQL)
EVENT_LINE_EXPORT_SQL = wire_line_sql("SELECT * FROM shop_events")
