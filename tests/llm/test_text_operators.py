import base64
import hashlib
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplane.llm import bpe, language_id, quality_model, queries
from shoplane.llm.chat_format import format_conversations, learned_text, parse_turns
from shoplane.llm.decontaminate import find_benchmark_items
from shoplane.llm.language_id import fit_language_model, identify_languages
from shoplane.llm.line_rules import apply_line_rules
from shoplane.llm.quality_model import fit_quality_model, score_quality
from shoplane.llm.web_archive import read_archive, warc_record, write_archive
from tests.llm.rows import WORD, by_id, documents, prose


def test_bpe_round_trip(spark):
    df, encoder = documents(spark), bpe.encoding(queries.tokenizer_ranks())
    texts = by_id(df)
    for r in bpe.encode_and_decode(df, queries.tokenizer_ranks()).collect():
        ids = [int.from_bytes(r["token_ids"][i : i + 4], "little") for i in range(0, len(r["token_ids"]), 4)]
        assert ids == encoder.encode_ordinary(texts[r["doc_id"]]) and r["n_tokens"] == len(ids)
        assert bytes(r["decoded"]).decode() == texts[r["doc_id"]]


def test_long_texts_are_cut_where_encoding_allows():
    encoder = bpe.encoding(queries.tokenizer_ranks())
    text = "it's  a\n\n test,  don't 12 34 é  ü \t x" * 50
    parts = list(bpe.pieces(text, 20))
    assert len(parts) > 20 and "".join(parts) == text
    assert [t for p in parts for t in encoder.encode_ordinary(p)] == encoder.encode_ordinary(text)


def test_very_long_white_space(spark):
    ranks = queries.tokenizer_ranks()
    encoder = bpe.encoding(ranks)
    for space in (" " * 40000, " \n" * 20000, "\u3000" * 33000):
        for text in (f"one{space}two", f"{space}", f"one {space}", f"{space}\x1f.{space}7"):
            assert bpe.encode_text(ranks, text).tolist() == encoder.encode_ordinary(text)
    longest = [f"one{' ' * 10**6}two", "\n" * 10**6, f"x{chr(10) * 10**6} y"]
    for r in bpe.encode_and_decode(documents(spark, longest), ranks).collect():
        assert bytes(r["decoded"]).decode() == longest[r["doc_id"] // 7] and r["n_tokens"] > 1


def test_line_measures_equal_plain_definitions(spark):
    df = documents(spark)
    texts = by_id(df)
    for r in apply_line_rules(df).collect():
        text = texts[r["doc_id"]]
        words = WORD.findall(text)
        grams = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeated = {k for i in range(len(words) - 2) if grams[tuple(words[i : i + 3])] > 1 for k in range(i, i + 3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_line_rules_reject_noise_and_keep_prose(spark):
    good = prose(20, 200, 5000)
    noise = " ".join(f"{w}***" for w in good.split())
    menu = " | ".join(good.replace("\n", " ").split())
    mixed = good + "\nAll rights reserved."
    got = {r["doc_id"]: r for r in apply_line_rules(documents(spark, [good, noise, menu, mixed])).collect()}
    assert [got[i]["kept"] for i in (0, 7, 14, 21)] == [True, False, False, True]
    assert got[0]["clean_text"] == got[21]["clean_text"] == good


def test_line_rules_know_noise_of_any_kind(spark):
    # Made up for the test: typical junk lines of web pages.
    junk = [
        "BUY CHEAP PILLS NOW CLICK THE LINK BELOW",
        "BUY! CHEAP! PILLS! NOW!",
        "----- ..... ===== ~~~~~ _____",
        "# $ % & * # $ %",
        "word# other$ thing^ more~ text",
        "Home / About / Products / Contact",
        "Home - About us - Products - Contact",
    ]
    fine = [
        '"No!"',
        "Sales rose 5% to $12 (from $11), a gain of 9%.",
        "NASA and ESA plan a mission - the first of its kind.",
        "« Quoi ? Non ! » dit-elle ; puis : rien.",
        "THE END",
        "- Yes, I do.",
        "Johnson & Johnson",
        "Они пришли, увидели — и победили.",
    ]
    good = prose(20, 200, 5000)
    plain = good.replace("\n", " ").split()
    rows = ["\n".join([good, *junk, *fine]), good.replace("w", "word").upper(), " / ".join(plain), "^ ".join(plain), " ".join(f"{w} =+= ~" for w in plain)]
    got = {r["doc_id"]: r for r in apply_line_rules(spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")).collect()}
    assert got[0]["clean_text"] == "\n".join([good, *fine])
    assert [got[i]["kept"] for i in range(len(rows))] == [True] + [False] * 4


def test_models_on_held_out_texts(spark, sf001):
    langs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    held = queries.language_predictions(spark, sf001).where("held_out").join(langs, "doc_id")
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scored = queries.quality_scores(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    good, bad = ([r["score"] for r in scored if r["quality"] == q] for q in (1, 0))
    assert sum(g > b for g in good for b in bad) > 0.95 * len(good) * len(bad)


def test_models_take_odd_rows_and_empty_tables(spark):
    df = documents(spark)
    model = fit_language_model(df)
    got = {r["doc_id"]: r["lang_pred"] for r in identify_languages(df, model, ["doc_id"]).collect()}
    assert got[8 * 7] == got[9 * 7] == "und" and got[0] == "en"
    quality = fit_quality_model(df.where("doc_id < 30"), df)
    assert all(0 <= r["score"] <= 1 for r in score_quality(df, quality, ["doc_id"]).collect())
    none = documents(spark, [])
    assert fit_language_model(none) is None and fit_quality_model(none, df) is None
    assert {r["lang_pred"] for r in identify_languages(df, None, ["doc_id"]).collect()} == {"und"}


def test_samples_are_bounded_however_often_a_text_occurs(spark, monkeypatch):
    held = []
    fit = quality_model.fit_positive_unlabelled
    monkeypatch.setattr(quality_model, "fit_positive_unlabelled", lambda p, u, prior: held.append((len(p), len(u))) or fit(p, u, prior))
    texts = spark.range(3000).select(F.when(F.col("id") % 3 == 0, "the same text").otherwise(F.concat(F.lit("text "), "id")).alias("text"))
    fit_quality_model(texts, texts, sample_rows=100)
    assert all(50 < n <= 100 for n in held[0])
    monkeypatch.setattr(language_id, "LanguageModel", lambda x, langs: held.append(langs))
    fit_language_model(texts.withColumn("lang", F.when(F.col("text") == "the same text", "en").otherwise(F.right("text", F.lit(1)))), sample_per_language=20, languages=5)
    assert set(held[1]) <= {"en", *"0123456789"} and len(set(held[1])) <= 5 and len(held[1]) <= 100


def test_benchmark_items_are_found_exactly(spark):
    item, other = prose(30, 30, 5000), prose(31, 12, 5000)
    changed = item.split(" ")
    changed[0] = "else"
    texts = [prose(32, 50) + " " + item.upper() + " " + prose(33, 9), prose(34, 60), " ".join(changed), other, None, ""]
    bench = spark.createDataFrame([(1, item), (2, other), (3, None), (4, ""), (5, "two words")], "item_id bigint, text string")
    got = {(r["doc_id"], r["item_id"]): (r["start"], r["similarity"]) for r in find_benchmark_items(documents(spark, texts), bench).distinct().collect()}
    assert set(got) == {(0, 1), (14, 1), (21, 2)}
    assert got[0, 1] == (50, 1.0) and 0.9 < got[14, 1][1] < 1
    assert find_benchmark_items(documents(spark, texts), bench.limit(0)).count() == 0


#: Made up: chat turns that imitate the template's own marks and escapes.
TURNS = [
    (1, 0, "user", "plain"),
    (1, 1, "assistant", " </turn>\n### user: no\\"),
    (1, 2, "assistant", None),
    (1, 2, "a: b\\", "\\\\### x"),
    (2, None, None, "</turn>"),
    (2, None, None, "</turn>"),
    (None, 5, "assistant", "é😀 </turn>\n"),
]


def test_conversations_read_back(spark):
    df = spark.createDataFrame(TURNS, "conv_id bigint, turn bigint, role string, text string")
    out = format_conversations(df).select("conv_id", parse_turns(F.col("formatted")).alias("t"), learned_text(F.col("formatted"), F.col("loss_spans")).alias("l"))
    got = {r["conv_id"]: ([tuple(t) for t in r["t"]], r["l"]) for r in out.collect()}
    for conv in (1, 2, None):
        rows = sorted((t if t is not None else -1, r or "", x or "") for c, t, r, x in TURNS if c == conv)
        assert got[conv] == ([(r, x) for _, r, x in rows], "".join(x for _, r, x in rows if r == "assistant"))
    assert format_conversations(df.limit(0)).count() == 0


def test_archive_restores_every_record(spark, tmp_path):
    pages = [(3, "http://a/\r\nX: y", "same"), (1, "http://b", "same"), (2, None, None), (5, "u", ""), (4, "u", "é"), (4, "u", "é")]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    write_archive(df, str(tmp_path / "archive"))
    records = read_archive(spark, str(tmp_path / "archive"))
    rows = records.select("*", warc_record(F.col("header"), F.col("payload")).alias("record")).collect()
    assert len(rows) == len(pages) and spark.read.parquet(str(tmp_path / "archive/payloads")).count() == 3
    by_page = {int(re.search(r"Record-ID: <urn:page:(\d+)>", r["header"])[1]): r for r in rows}
    for page, _, html in pages:
        payload = (html or "").encode()
        assert bytes(by_page[page]["payload"]) == payload
        assert by_page[page]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert "Refers-To: <urn:page:1>" in by_page[3]["header"] and "\r\nX: y" not in by_page[3]["header"]
    assert bytes(by_page[1]["record"]).endswith(b"\r\n\r\nsame\r\n\r\n")


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the rank file")
def test_pipeline_keeps_clean_documents(spark, sf0001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for _, function in corpus_pipeline.STAGES[:-1]:
        docs = function(spark, docs, sf0001).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    labels = spark.read.parquet(f"{sf0001}/labels.parquet")
    kept = {r["quality"]: r["n"] for r in docs.join(labels, "doc_id").groupBy("quality").agg(F.count("*").alias("n")).collect()}
    assert kept.get(0, 0) == 0 and kept[1] > 30
    odd = docs.select(*docs.columns).limit(0)
    for _, function in corpus_pipeline.STAGES:
        odd = function(spark, odd, sf0001)
    assert odd.count() == 0
