import random
from collections import Counter

import numpy as np
import pytest

from shoplane.llm import jaccard_join, substring_dedup, suffix_dedup
from shoplane.llm.components import connected_components
from shoplane.llm.jaccard_join import near_duplicate_groups
from shoplane.llm.substring_dedup import remove_repeated_passages
from shoplane.llm.suffix_dedup import remove_repeated_strings
from shoplane.llm.suffix_order import suffix_order
from tests.llm.rows import WORD, by_id, documents, prose, texts


def test_suffix_order_equals_plain_sorting():
    rng = np.random.default_rng(5)
    for n in [*range(12), 50, 301, 302, 303]:
        for symbols in (1, 2, 5, 250):
            text = rng.integers(0, symbols, n)
            assert suffix_order(text).tolist() == sorted(range(n), key=lambda i: text[i:].tolist())


@pytest.mark.parametrize("length", [40, 400])
def test_repeated_strings_equal_brute_force(spark, length):
    df = documents(spark)
    got = {r["doc_id"]: r for r in remove_repeated_strings(df, length).collect()}
    rows = [(r["doc_id"], (r["text"] or "").encode()) for r in df.collect()]
    seen: dict[bytes, int] = {}
    for _, data in rows:
        for i in range(len(data) - length + 1):
            seen[data[i : i + length]] = seen.get(data[i : i + length], 0) + 1
    for doc, data in rows:
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if seen[data[i : i + length]] > 1:
                gone[i : i + length] = True
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        assert (got[doc]["n_bytes"], got[doc]["n_removed"], bytes(got[doc]["kept"])) == (len(data), gone.sum(), kept)
        edges = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]]))).tolist()
        assert [(s["start"], s["end"]) for s in got[doc]["spans"]] == list(zip(edges[::2], edges[1::2], strict=True))


@pytest.mark.parametrize("keep_first", [False, True])
def test_a_string_in_very_many_documents_is_never_gathered(spark, monkeypatch, keep_first):
    length, most, solve = 100, 5000, suffix_dedup._repeats

    def bounded(rows, *args):
        held = Counter()
        for deal, *_, piece in rows:
            held[deal] += len(piece)
        assert max(held.values()) <= most
        return solve(rows, *args)

    monkeypatch.setattr(suffix_dedup, "MAX_LENGTH", most)
    monkeypatch.setattr(suffix_dedup, "_repeats", bounded)
    quoted, rare = prose(40, 60), prose(41, 40)
    rows = [f"{prose(100 + i, 30)} {quoted} {prose(400 + i, 30)}" for i in range(150)] + [prose(42, 20) + rare, prose(43, 20) + rare]
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string").repartition(3)
    got = {r["doc_id"]: bytes(r["kept"]).decode() for r in remove_repeated_strings(df, length, keep_first).collect()}
    places: dict[str, list] = {}
    for i, text in enumerate(rows):
        for j in range(len(text) - length + 1):
            places.setdefault(text[j : j + length], []).append((i, j))
    gone = {(i, j + k) for found in places.values() if len(found) > 1 for i, j in found[keep_first:] for k in range(length)}
    assert got == {i: "".join(c for j, c in enumerate(text) if (i, j) not in gone) for i, text in enumerate(rows)}


def test_first_string_stays_and_characters_stay_whole(spark):
    text = "é" * 100
    df = spark.createDataFrame([(2, "b" + text), (1, "a" + text)], "doc_id bigint, text string")
    got = {r["doc_id"]: bytes(r["kept"]).decode() for r in remove_repeated_strings(df, 151, keep_first=True, whole_characters=True).collect()}
    assert got[1].startswith("a") and len(got[2]) < len(got[1])


def test_repeated_passages_equal_brute_force(spark):
    df = documents(spark)
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in remove_repeated_passages(df, 13).collect()}
    docs = {i: WORD.findall(t) for i, t in by_id(df).items()}
    first: dict[tuple, int] = {}
    for i in sorted(docs):
        for j in range(len(docs[i]) - 12):
            first.setdefault(tuple(docs[i][j : j + 13]), i)
    for i, words in docs.items():
        gone = {k for j in range(len(words) - 12) if first[tuple(words[j : j + 13])] < i for k in range(j, j + 13)}
        assert got[i] == (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))


def test_a_passage_in_very_many_documents_is_dealt_to_many_places(spark, monkeypatch):
    quoted, found, runs_of = prose(50, 30), [], substring_dedup.anchor_runs
    rows = [f"{prose(500 + i % 90, 20)} {quoted} {prose(900 + i % 90, 20)}" for i in range(240)]
    monkeypatch.setattr(substring_dedup, "anchor_runs", lambda *args, **kw: found.append(runs_of(*args, **kw)) or found[-1])
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string").repartition(4)
    got = {r["doc_id"]: r["kept_text"] for r in remove_repeated_passages(df, 13).collect()}
    assert got == dict(enumerate(without_earlier_passages(rows)))
    alike = found[0].groupBy("deal").count().agg({"count": "max"}).first()[0]
    assert alike <= 2 * 4 < found[0].groupBy("anchor").count().agg({"count": "max"}).first()[0]


def without_earlier_passages(rows: list[str], length: int = 13) -> list[str]:
    seen, out = set(), []
    for text in rows:
        words = WORD.findall(text)
        windows = [tuple(words[j : j + length]) for j in range(len(words) - length + 1)]
        gone = {j + k for j, window in enumerate(windows) if window in seen for k in range(length)}
        seen.update(windows)
        out.append(" ".join(w for k, w in enumerate(words) if k not in gone))
    return out


def family(seed: int) -> list[str]:
    """Copies of one text with more and more changes, some near each other only through a third."""
    rng, words = random.Random(seed), prose(seed, 60).split(" ")
    out = []
    for i in range(60):
        changed = list(words)
        for _ in range(rng.randrange(1 + i // 10)):
            changed[rng.randrange(len(words))] = f"x{rng.randrange(9)}"
        out.append(" ".join(changed))
    return out


@pytest.mark.parametrize(("n", "percent", "part", "in_common"), [(4, 85, 1000, 64), (5, 80, 1000, 64), (2, 60, 1000, 64), (4, 85, 7, 1), (4, 85, 7, 0), (2, 80, 3, 2)])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, n, percent, part, in_common):
    monkeypatch.setattr(jaccard_join, "IN_COMMON", in_common)
    df = documents(spark, texts() + family(21))
    sets = {}
    for i, text in by_id(df).items():
        words = WORD.findall(text.lower() if text.isascii() else text.translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(words[j : j + n]) for j in range(max(len(words) - n + 1, 1))} if words else set()
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_groups(df, n, percent, part_documents=part).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_documents_with_a_common_template_meet_nobody(spark, monkeypatch):
    # Every document has the same frame of 60 words around 120 of its own; some are copies but for a word.
    frame, rows = prose(90, 60, 5000), []
    for i in range(400):
        own = prose(1000 + i, 120, 50000)
        rows += [f"{frame} {own}"] + [f"{frame} {own} more"] * (i % 40 == 0)
    stored, stage = [], jaccard_join.stage
    monkeypatch.setattr(jaccard_join, "stage", lambda df, name: stored.append(name) or stage(df, name))
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string").repartition(3)
    got = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(df, 4, 85, part_documents=50).collect()}
    first = {}
    assert got == {i: first.setdefault(text.removesuffix(" more"), i) for i, text in enumerate(rows)}
    assert "rare-heads" in stored and "region-visits" not in stored


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_empty_tables(spark):
    df = documents(spark, [])
    assert remove_repeated_strings(df).count() == remove_repeated_passages(df).count() == near_duplicate_groups(df).count() == 0


def test_null_ids(spark):
    df = spark.createDataFrame([(None, "a b c d e f " * 10), (3, "a b c d e f " * 10)], "doc_id bigint, text string")
    assert {r["doc_id"]: r["n_removed"] for r in remove_repeated_passages(df).collect()} == {None: 0, 3: 0}
    assert {r["doc_id"]: r["n_removed"] for r in remove_repeated_strings(df, 50).collect()} == {None: 120, 3: 120}
    assert {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(df).collect()} == {None: None, 3: 3}
