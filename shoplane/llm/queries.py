"""Ready-made corpus jobs, each ``job(spark, data_dir) -> DataFrame`` over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.llm import bpe
from shoplane.llm.chat_format import format_conversations, learned_text, parse_turns
from shoplane.llm.decontaminate import find_benchmark_items
from shoplane.llm.jaccard_join import near_duplicate_groups
from shoplane.llm.language_id import fit_language_model, identify_languages
from shoplane.llm.line_rules import apply_line_rules
from shoplane.llm.personal_data import KINDS, find_personal_data, fit_tagger, labelled_lines
from shoplane.llm.quality_model import fit_quality_model, score_quality
from shoplane.llm.substring_dedup import remove_repeated_passages
from shoplane.llm.suffix_dedup import remove_repeated_strings
from shoplane.llm.turn_repair import repair_conversations
from shoplane.llm.web_archive import header_value, page_of, read_archive, write_archive
from shoplane.llm.whitening import whiten
from shoplane.session import work_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_ranks(folder: str | None = None) -> bytes:
    """The rank file of the 50k byte-level vocabulary in ``folder`` (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the 50k byte-level vocabulary and decode it again.

    Returns ``doc_id``, ``n_tokens`` and hex digests of the ids and of the decoded bytes.
    """
    out = bpe.encode_and_decode(_table(spark, data_dir, "documents"), tokenizer_ranks())
    return out.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def _fold(folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality with a model that never saw fold 0 of 5.

    Positives are the documents labelled good, unlabelled texts all others.  Returns ``doc_id``,
    ``held_out`` (fold 0), ``score`` and ``predicted`` (1 from a score of 0.3).
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", (_fold(5) == 0).alias("held_out"))
    good = _table(spark, data_dir, "labels").where("quality = 1").select("doc_id").distinct()
    seen = docs.where(~F.col("held_out"))
    model = fit_quality_model(seen.join(good, "doc_id", "left_semi"), seen)
    scored = score_quality(docs, model, ["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model that never saw fold 1 of 3.

    Returns ``doc_id``, ``held_out`` (fold 1), ``lang_pred`` (``und`` without letters) and ``score``.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang", (_fold(3) == 1).alias("held_out"))
    model = fit_language_model(docs.where(~F.col("held_out")))
    return identify_languages(docs, model, ["doc_id", "held_out"])


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality measures and whether the line rules keep it."""
    judged = apply_line_rules(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least 0.85 over four-word shingles."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=4, percent=85)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 400-byte strings that occur more than once: sizes, cuts and a digest of the rest."""
    out = remove_repeated_strings(_table(spark, data_dir, "documents"), length=400)
    return out.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document and benchmark item that it contains, almost or exactly, and where."""
    return find_benchmark_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back from the text, and return sizes and digests of what was read.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``.
    """
    formatted = format_conversations(turns)
    read = formatted.select(
        "conv_id", parse_turns(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"), F.length("formatted").alias("size")
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.col("size").cast("bigint").alias("formatted_chars"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page by content, read the archive back, and return what each record says."""
    target = work_dir(spark, "web-archive")
    write_archive(_table(spark, data_dir, "pages"), target)
    records = read_archive(spark, target)
    return records.select(
        page_of(header_value(F.col("header"), "WARC-Record-ID")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        header_value(F.col("header"), "WARC-Type").alias("record_type"),
        page_of(header_value(F.col("header"), "WARC-Refers-To")).alias("refers_to"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 13-word passages that an earlier one already has: sizes and a digest of the rest."""
    out = remove_repeated_passages(_table(spark, data_dir, "documents"), length=13)
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repaired_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Repair ``turns`` and return, for every ``conv_id`` of ``conversations``, its faults, edits and a digest of what is left.

    The digest covers lines of ``role:text``.  A conversation without any turn has no faults and no edits.
    """
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    found = repair_conversations(turns).select(F.col("conv_id").alias("_id"), *counts, "audit", lines.alias("_lines"))
    every = conversations.select("conv_id").distinct()
    out = every.join(found, every["conv_id"].eqNullSafe(found["_id"]), "left")
    digest = F.sha2(F.coalesce("_lines", F.lit("")).cast("binary"), 256).alias("repaired_sha256")
    return out.select("conv_id", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts), F.coalesce("audit", F.lit("")).alias("audit"), digest)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the four main axes of all of them, one row for each axis."""
    out = whiten(_table(spark, data_dir, "embeddings"), components=4)
    axes = F.posexplode(F.arrays_zip("whitened", "explained")).alias("axis", "on_axis")
    rows = out.select("vec_id", "n", "deviation", "identity_error", axes)
    return rows.select("vec_id", (F.col("axis") + 1).alias("component"), "n", "deviation", "on_axis.whitened", "on_axis.explained", "identity_error")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the personal data in it: what patterns found, by kind, and all spans.

    Spans read ``kind:start:end``.  ``base_sha256`` is a digest of those that patterns found.
    """
    out = find_personal_data(_table(spark, data_dir, "documents"), fit_tagger(labelled_lines()))
    by_pattern = F.filter("spans", lambda s: s["by_pattern"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(by_pattern, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return out.select("doc_id", *map(count, KINDS), F.sha2(listed(by_pattern).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
