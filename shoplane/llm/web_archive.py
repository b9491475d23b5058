"""A content-addressed web archive: every payload is stored once.

The archive folder holds two Parquet tables.  ``payloads`` keeps each distinct
payload under its SHA-256 digest.  ``headers`` keeps the exact header block of
every WARC record with the digest of its payload.  Joining both on the digest
gives back the original records.

Of records with equal payloads the one with the smallest page id is the
``response``; the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_LINE = "\r\n"


def sha1_base32(data: Column) -> Column:
    """The SHA-1 digest in upper-case base 32 (RFC 4648), as WARC headers write it."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def _field(name: str, value: Column) -> Column:
    """One header line; nothing when the value is null.  Line breaks within a value are percent-encoded."""
    safe = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit(_LINE)), F.lit(""))


def write_archive(pages: DataFrame, target: str, captured: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Archive ``pages`` (page_id, url, html) in the new folder ``target``.

    A null html is an empty payload and a null url leaves out the target line.
    Payloads under ``least_bytes`` are never revisited.  ``captured`` is the
    records' WARC-Date; pages carry no time of their own.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    first = rows.groupBy("digest").agg(F.min("page_id").alias("first_id"))

    # Joined on the id too, so the copies of a common payload are spread out; a page given twice is stored once.
    def named(page_id: str) -> Column:
        return F.coalesce(F.col(page_id).cast("string"), F.lit("")).alias("page")

    chosen = first.select("digest", named("first_id"))
    stored = rows.select("digest", named("page_id"), "payload").join(chosen, ["digest", "page"])
    stored.dropDuplicates(["digest", "page"]).select("digest", "payload").write.parquet(f"{target}/payloads")

    size = F.length("payload")
    lines = rows.select("page_id", "url", "digest", size.alias("size"), sha1_base32(F.col("payload")).alias("sha1")).join(first, "digest")
    revisit = ~F.col("page_id").eqNullSafe(F.col("first_id")) & (F.col("size") >= least_bytes)
    header = F.concat(
        F.lit("WARC/1.1" + _LINE),
        _field("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        _field("WARC-Record-ID", _record_id(F.col("page_id"))),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Date", F.lit(captured)),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        _field("WARC-Profile", F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        _field("WARC-Refers-To", F.when(revisit, _record_id(F.col("first_id")))),
        _field("Content-Type", F.lit("text/html; charset=utf-8")),
        _field("Content-Length", F.when(revisit, F.lit("0")).otherwise(F.col("size").cast("string"))),
        F.lit(_LINE),
    )
    lines.select(header.alias("header"), "digest").write.parquet(f"{target}/headers")


def header_value(header: Column, name: str) -> Column:
    """A field of a header block; null when it is missing."""
    pattern = rf"\r\n{name}: ([^\r\n]*)"
    return F.when(header.rlike(pattern), F.regexp_extract(header, pattern, 1))


def read_archive(spark: SparkSession, target: str) -> DataFrame:
    """Every archived record: ``header``, full ``payload``, ``payload_bytes`` and ``payload_digest``.

    Each stored payload is hashed once, and the job stops if it does not match
    the digest it is stored under, or the one in a record's header.
    """
    stored = spark.read.parquet(f"{target}/payloads")
    intact = F.when(F.sha2("payload", 256) == F.col("digest"), sha1_base32(F.col("payload"))).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))))
    stored = stored.select("digest", "payload", F.length("payload").cast("bigint").alias("payload_bytes"), intact.alias("payload_digest"))
    records = spark.read.parquet(f"{target}/headers").join(stored, "digest")
    named = header_value(F.col("header"), "WARC-Payload-Digest")
    agreed = F.when(named == F.concat(F.lit("sha1:"), F.col("payload_digest")), F.col("payload_digest")).otherwise(F.raise_error(F.concat(F.lit("wrong payload for "), F.col("header"))))
    return records.select("header", "payload", "payload_bytes", agreed.alias("payload_digest"))


def warc_record(header: Column, payload: Column) -> Column:
    """The record as it stands in a WARC file; a revisit has no content of its own."""
    content = F.when(header_value(header, "WARC-Type") == "revisit", F.lit("").cast("binary")).otherwise(payload)
    return F.concat(header.cast("binary"), content, F.lit(_LINE * 2).cast("binary"))


def page_of(record_id: Column) -> Column:
    return F.regexp_extract(record_id, r"<urn:page:(-?\d+)>", 1).try_cast("bigint")
