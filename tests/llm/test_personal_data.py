import hashlib
import random
import re

import numpy as np
import pytest

from shoplane.llm import queries
from shoplane.llm.personal_data import KINDS, find_by_pattern, find_personal_data, fit_tagger, labelled_lines, marked_words, text_arrays
from shoplane.llm.sequence_field import SequenceField
from tests.llm.rows import by_id, documents, texts

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """The definition, with the simplest possible code."""
    out = [("email", *m.span()) for m in re.finditer(EMAIL, text)]
    out += [("ip", *m.span()) for m in re.finditer(IP, text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(CARD, text):
        digits = [int(c) for c in m[0] if c in "0123456789"]
        total = sum(digits[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
        if 13 <= len(digits) <= 19 and total % 10 == 0:
            out.append(("card", *m.span()))
    out += [("phone", *m.span()) for m in re.finditer(PHONE, text) if 9 <= sum(c in "0123456789" for c in m[0]) <= 15]
    return out


#: Made up: personal data in the middle of other numbers and marks.
ODD = [
    "a@b.c@d.e.f x@y@z.w @q.r é.a@b.cd. a@b a..b@c-d.e..f",
    "1.2.3.4.5.6.7.8.9 256.1.1.1 1.1.1.001 1.2.3 0001.2.3.4",
    "4465758382889437 4465758382889437, 4465 7583 8288 9437; 4465-7583-8288-9438",
    "+1 (743) 555-3824 12 +1 (743) 555-3824. ++49 30 1234567 +1",
    "é😀 +1 (743) 555-3824 ü a1@b.de",
]


@pytest.fixture(scope="module")
def tagger():
    return fit_tagger(labelled_lines())


def test_patterns_equal_their_plain_definition():
    rng = random.Random(5)
    noise = ["".join(rng.choices("1234567890 .-+()@ab", k=200)) for _ in range(300)]
    for text in [*ODD, *noise]:
        assert sorted(find_by_pattern(text)) == sorted(plain_spans(text)), text


def test_patterns_are_fast_on_very_long_words():
    for text in ["a" * 10**6, "1" * 10**6, "999." * 10**6, "+" * 10**6, "a@" * 10**5]:
        assert not list(find_by_pattern(text + "!"))


def test_spans_of_whole_texts(spark, tagger):
    df = documents(spark, [*texts(), *ODD, "7 " * 100000 + ODD[4]])
    found = by_id(df)
    rows = find_personal_data(df, tagger).collect()
    assert len(rows) == df.count()
    for r in rows:
        text = found[r["doc_id"]]
        assert sorted(tuple(s)[:3] for s in r["spans"] if s["by_pattern"]) == sorted(plain_spans(text))
        assert r["spans"] == sorted(r["spans"], key=lambda s: (KINDS.index(s["kind"]), s["start"]))
    assert find_personal_data(df.limit(0), tagger).count() == 0
    assert [r["spans"] for r in find_personal_data(documents(spark, ["no numbers at all"]), tagger).collect()] == [[], []]


def test_the_field_adds_other_spellings_and_leaves_other_numbers(spark, tagger):
    texts = [
        "call (743) 555-3824 today, or 743-555-3824.",
        "4465758382889437 4465758382889437 twice",
        "from 2001:db8:85a3::8a2e:370 on",
        "In 2024-01-15 at 10:20 we sold 1,234.50 of 5000 (12%), see no. 48213, v1.2.3 and 978-3-16-148410-0.",
    ]
    got = {r["doc_id"]: [(s["kind"], texts[r["doc_id"] // 7][s["start"] : s["end"]]) for s in r["spans"]] for r in find_personal_data(documents(spark, texts), tagger).collect()}
    assert got[0] == [("phone", "(743) 555-3824"), ("phone", "743-555-3824")]
    assert got[7] == [("card", "4465758382889437")] * 2
    assert got[14] == [("ip", "2001:db8:85a3::8a2e:370")]
    assert got[21] == []


def test_ready_made_job(spark, sf0001):
    texts = by_id(spark.read.parquet(f"{sf0001}/documents.parquet"))
    for r in queries.personal_data(spark, sf0001).collect():
        spans = sorted(plain_spans(texts[r["doc_id"]]), key=lambda s: (KINDS.index(s[0]), s[1]))
        assert [r[f"n_{kind}"] for kind in KINDS] == [sum(s[0] == kind for s in spans) for kind in KINDS]
        listed = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert r["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r["spans"].split(",")) or not listed


def test_held_out_lines_are_labelled(tagger):
    texts, spans = zip(*labelled_lines(400, seed=77), strict=True)
    found = marked_words(*text_arrays(list(texts)))
    wanted = [next((1 + (a != i) + 2 * KINDS.index(k) for k, a, b in spans[t] if a <= i < b), 0) for t, i in zip(found.text, found.start, strict=True)]
    assert np.mean(tagger.decode(found.features, found.chains) == wanted) > 0.98


def test_decoding_and_expectations_equal_trying_all_labels():
    rng = np.random.default_rng(2)
    field = SequenceField(6, 3)
    field.weights, field.moves = rng.normal(size=(6, 3)), rng.normal(size=(3, 3))
    lengths = np.array([2, 4, 1, 3])
    units = rng.integers(0, 6, (lengths.sum(), 2))
    got, begin = field.decode(units, lengths), 0
    for n in lengths:
        ways = np.stack(np.meshgrid(*[range(3)] * n, indexing="ij"), -1).reshape(-1, n)
        before = np.hstack([np.zeros((len(ways), 1), int), ways[:, :-1]])
        scores = field.weights[units[begin : begin + n]].sum(1)[np.arange(n), ways].sum(1) + field.moves[before, ways].sum(1)
        assert (got[begin : begin + n] == ways[scores.argmax()]).all()
        begin += n
