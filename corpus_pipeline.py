"""From raw documents to token ids: rules, near-duplicates, repeated strings, benchmark leaks, encoding.

Every stage is a function of ``(spark, docs, sf_dir)`` and works on all that the
stage before it kept.  All but the last return the columns of ``documents``;
where a stage changes a text, ``n_chars`` follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.llm.bpe import encode_and_decode
from shoplane.llm.decontaminate import find_benchmark_items
from shoplane.llm.jaccard_join import near_duplicate_groups
from shoplane.llm.line_rules import apply_line_rules
from shoplane.llm.queries import tokenizer_ranks
from shoplane.llm.suffix_dedup import remove_repeated_strings
from shoplane.session import stage

#: Shorter than any passage of fifty ordinary words.
REPEAT_BYTES = 200


def _with_text(docs: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """``docs`` with the column ``text`` as its new text."""
    new = F.col(text)
    changed = {"text": new} | ({"n_chars": F.length(new).cast(docs.schema["n_chars"].dataType)} if "n_chars" in columns else {})
    return docs.withColumns(changed).select(*columns)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop noisy lines, and documents that are too short, repetitive or lose too much."""
    return _with_text(apply_line_rules(docs).where("kept"), "clean_text", docs.columns)


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for each row, and the new column's name.

    Ids may be null or repeated, so stages tell rows apart by their place.  It
    is the same on every reading, as each stage reads stored files.
    """
    name = "_row"
    while name in docs.columns:
        name += "_"
    return docs.withColumn(name, F.monotonically_increasing_id()), name


def _found(rows: DataFrame, number: str) -> DataFrame:
    return rows.select(F.col(number).alias("_found")).distinct()


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates; rows that only share an id, or have none, are no group."""
    rows, number = _numbered(docs)
    later = near_duplicate_groups(rows, id_col=number).where(F.col(number) != F.col("component_id"))
    return rows.join(_found(later, number), F.col(number) == F.col("_found"), "left_anti").select(*docs.columns)


def repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave strings that occur more than once only where they occur first; drop documents of which nothing is left."""
    rows, number = _numbered(docs)
    cut = remove_repeated_strings(rows, length=REPEAT_BYTES, keep_first=True, whole_characters=True, id_col=number).where("n_removed > 0")
    cut = cut.select(F.col(number).alias("_found"), F.col("kept").cast("string").alias("_kept"))
    joined = rows.join(cut, F.col(number) == F.col("_found"), "left").withColumn("_text", F.when(F.col("_found").isNull(), F.col("text")).otherwise(F.col("_kept")))
    return _with_text(joined.where("_found is null or trim(_text) <> ''"), "_text", docs.columns)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    rows, number = _numbered(docs)
    items = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    leaks = _found(find_benchmark_items(rows, items, id_col=number), number)
    return rows.join(leaks, F.col(number) == F.col("_found"), "left_anti").select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text; ``token_ids`` holds little-endian unsigned 32-bit integers."""
    return encode_and_decode(docs, tokenizer_ranks()).select("doc_id", "n_tokens", "token_ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("repeated strings", repeated_strings),
    ("benchmark leaks", benchmark_leaks),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over ``documents``, each one's result written as Parquet and read again."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
