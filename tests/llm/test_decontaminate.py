import random
from collections import Counter

from shoplane.llm.decontaminate import find_benchmark_items
from tests.llm.rows import WORD, prose, texts


def test_documents_shorter_than_an_item_are_compared(spark):
    item = prose(60, 39, 5000).split()
    texts = [item[:-1], item[4:], item[:20], item[2:-2] + ["else"], item]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    bench = spark.createDataFrame([(1, " ".join(item)), (2, prose(61, 12, 5000))], "item_id bigint, text string")
    got = {r["doc_id"]: (r["item_id"], r["start"], r["n_words"], round(r["similarity"], 6)) for r in find_benchmark_items(docs, bench).collect()}
    assert got == {0: (1, 0, 38, round(34 / 35, 6)), 1: (1, 0, 35, round(31 / 35, 6)), 3: (1, 0, 36, round(31 / 36, 6)), 4: (1, 0, 39, 1.0)}


def shingles(words: list[str]) -> Counter:
    return Counter(zip(*(words[i:] for i in range(5)), strict=False)) if len(words) >= 5 else Counter([tuple(words)])


def test_findings_equal_brute_force(spark):
    rng = random.Random(8)
    items = [prose(200 + i, n, 60 if i % 3 else 5000) for i, n in enumerate([3, 4, 5, 12, 30, 30, 30, 45, 45, 80])] + ["same " * 20, "", None, " \n"]
    items.append(items[4])
    docs = texts()
    for i in range(120):
        words = (items[i % 11] or "").split()
        for _ in range(rng.randrange(1 + len(words) // 20)):
            words[rng.randrange(len(words))] = "other"
        cut = " ".join(words[: len(words) - i % 3])
        docs.append(f"{prose(300 + i, rng.randrange(60))} {cut.upper() if i % 4 else cut} {prose(500 + i, rng.randrange(60))}")
    want = {}
    for d, text in enumerate(docs):
        found = WORD.findall((text or "").lower())
        for i, item in enumerate(items):
            size = len(own := WORD.findall((item or "").lower()))
            if not own or not found or (size < 5 and len(found) < size):
                continue
            best = (0.0, 0)
            for start in range(max(len(found) - size, 0) + 1):
                a, b = shingles(found[start : start + size]), shingles(own)
                best = max(best, ((a & b).total() / (a | b).total(), -start))
            if best[0] >= 0.8:
                want[d, i] = (-best[1], min(size, len(found)), round(best[0], 9))
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id bigint, text string").repartition(3)
    bench = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    got = [(r["doc_id"], r["item_id"], r["start"], r["n_words"], round(r["similarity"], 9)) for r in find_benchmark_items(df, bench).collect()]
    assert len(want) > 50 and sorted(got) == sorted((*k, *v) for k, v in want.items())
