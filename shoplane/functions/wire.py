"""The wire format of the shop-event feed, as column expressions.

A wire line is the text form of a five-field tuple::

    (2024-01-15 10:20:30.123,CId7,Purchase,PId42,19.99)

Decoding removes one leading '(' and one trailing ')' if present (no
trimming), splits on ',' and drops trailing empty fields.  A line with other
than five fields is rejected as ``field_count``; a fifth field that is not a
decimal number (sign, exponent, surrounding white space, NaN and Infinity
allowed) is rejected as ``price``.  Fields one to four are kept as sent; the
event time is parsed when it reads exactly ``yyyy-MM-dd HH:mm:ss`` with 1 to
3 optional fraction digits and names a real date, otherwise it is null, which
is not an error.

Encoding is the inverse: event time in UTC to the millisecond with trailing
zeros of the fraction trimmed down to one digit, price in its shortest
round-trip form.  The format has no escapes, so an event whose time is null
or whose text fields hold ',', CR or LF has no line.

Everything is built from Spark SQL functions, so the same expressions serve a
batch table and a stream, stay inside whole-stage code generation and let
Catalyst prune and push down around them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERROR_FIELD_COUNT = "field_count"
ERROR_PRICE = "price"

DECODED_COLUMNS = ["ts_text", "ts", "customer_id", "event_type", "product_id", "price", "error"]

# White space accepted around a price: space, tab, LF, VT, FF, CR.
_WS_CHARS = " \t\n\x0b\f\r"
_WS = r"[\t\n\x0B\f\r ]"
# A decimal number with optional sign and exponent, or NaN / Infinity.
PRICE_PATTERN = (
    r"^" + _WS + r"*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)" + _WS + r"*\z"
)
# Event time: yyyy-MM-dd HH:mm:ss with 1 to 3 optional fraction digits.
TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_parentheses(line: Column) -> Column:
    """Remove at most one leading '(' and one trailing ')'."""
    no_open = F.when(line.startswith("("), F.substring(line, 2, 1 << 30)).otherwise(line)
    return F.when(
        no_open.endswith(")"), F.substring(no_open, F.lit(1), F.length(no_open) - F.lit(1))
    ).otherwise(no_open)


def split_fields(line: Column) -> Column:
    """Fields of a line, after stripping parentheses and dropping trailing empty fields."""
    body = strip_parentheses(line)
    return F.split(F.rtrim(body, F.lit(",")), ",", -1)


def parse_price(text: Column) -> Column:
    """A price field as DOUBLE, or null when it is not a decimal number."""
    valid = text.rlike(PRICE_PATTERN)
    return F.when(valid, F.trim(text, F.lit(_WS_CHARS)).try_cast("double"))


def parse_event_time(text: Column) -> Column:
    """An event-time field as a UTC TIMESTAMP, or null when unreadable.

    One pattern check, then fixed-width fields; an impossible date or time
    (30 February, hour 24) gives null.
    """

    def digits(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).try_cast("int")

    ts = F.try_make_timestamp(
        digits(1, 4),
        digits(6, 2),
        digits(9, 2),
        digits(12, 2),
        digits(15, 2),
        F.substring(text, 18, 6).try_cast("decimal(16,6)"),
        F.lit("UTC"),
    )
    # make_timestamp reads second 60 as the next minute; the wire format has no leap seconds.
    return F.when(text.rlike(TS_PATTERN) & (digits(18, 2) < 60), ts)


def decode_lines(df: DataFrame, col: str = "value", on_error: str = "flag") -> DataFrame:
    """Append the decoded event columns to every row of ``df``.

    ``on_error="flag"`` keeps rejected lines with ``error`` set and the event
    columns null.  ``on_error="fail"`` stops the job at the first line that
    cannot be decoded, naming the reason and the line.
    """
    if on_error not in ("flag", "fail"):
        raise ValueError("on_error must be 'flag' or 'fail'")
    line = F.col(col)
    fields = F.col("_fields")
    n = F.coalesce(F.size(fields), F.lit(0))
    error = F.when(line.isNull() | (n != 5), F.lit(ERROR_FIELD_COUNT)).when(
        F.col("_price").isNull(), F.lit(ERROR_PRICE)
    )
    if on_error == "fail":
        message = F.concat(F.lit("undecodable wire line ("), error, F.lit("): "), F.coalesce(line, F.lit("NULL")))
        error = F.when(error.isNotNull(), F.raise_error(message)).cast("string")
    ok = F.col("error").isNull()
    decoded = (
        df.withColumn("_fields", split_fields(line))
        .withColumn("_price", parse_price(F.get(fields, 4)))
        .withColumn("error", error)
        .withColumn("ts_text", F.when(ok, F.get(fields, 0)))
        .withColumn("ts", parse_event_time(F.col("ts_text")))
        .withColumn("customer_id", F.when(ok, F.get(fields, 1)))
        .withColumn("event_type", F.when(ok, F.get(fields, 2)))
        .withColumn("product_id", F.when(ok, F.get(fields, 3)))
        .withColumn("price", F.when(ok, F.col("_price")))
        # As one generated row the columns are final: a filter on them would otherwise be
        # moved down to the text and split and parse it again for every use of a column.
        .select(*[c for c in df.columns if c not in DECODED_COLUMNS and c not in ("_fields", "_price")], F.inline(F.array(F.struct(*DECODED_COLUMNS))))
    )
    # As a filter the check also runs for a caller who reads no decoded column.
    return decoded.where(ok) if on_error == "fail" else decoded


def format_event_time(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.fff`` in the session zone, fraction zeros trimmed to one digit."""
    full = F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSS")
    return F.regexp_replace(full, r"(\.[0-9]*?[0-9])0+\z", "$1")


def format_price(price: Column) -> Column:
    """Shortest round-trip decimal: plain from 0.001 up to 10^7, else d.dddE±n."""
    return price.cast("string")


def _encodable(text: Column) -> Column:
    return text.isNotNull() & ~text.rlike(r"[,\r\n]")


def encode_line(
    ts: Column | str = "ts",
    customer_id: Column | str = "customer_id",
    event_type: Column | str = "event_type",
    product_id: Column | str = "product_id",
    price: Column | str = "price",
) -> Column:
    """The wire line of an event, or null when the event cannot be written unambiguously."""
    ts, customer_id, event_type, product_id, price = map(_col, (ts, customer_id, event_type, product_id, price))
    line = F.concat(
        F.lit("("),
        format_event_time(ts),
        F.lit(","),
        customer_id,
        F.lit(","),
        event_type,
        F.lit(","),
        product_id,
        F.lit(","),
        format_price(price),
        F.lit(")"),
    )
    ok = ts.isNotNull() & price.isNotNull() & _encodable(customer_id) & _encodable(event_type) & _encodable(product_id)
    return F.when(ok, line)
