from collections import Counter

import corpus_pipeline
from tests.llm.rows import prose


def test_a_document_inside_another_stays_once(spark):
    inner, other = prose(50, 80), prose(51, 80)
    rows = [(1, f"{prose(52, 90)} {inner} {prose(53, 90)}"), (2, inner), (3, other), (4, f"{prose(54, 90)} {other} {prose(55, 90)}")]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id bigint, text string, n_chars bigint")
    got = {r["doc_id"]: r["text"] for r in corpus_pipeline.repeated_strings(spark, docs, "").collect()}
    assert set(got) == {1, 3, 4} and (got[1], got[3]) == (rows[0][1], other)
    assert other not in got[4] and got[4].startswith(prose(54, 90)) and got[4].endswith(prose(55, 90))


def test_rows_with_equal_or_null_ids_are_told_apart(spark, tmp_path):
    item, shared = prose(60, 40, 5000), prose(61, 60, 5000)
    alone = [prose(70 + i, 90, 5000) for i in range(4)]
    texts = [(7, alone[0]), (7, alone[1]), (None, alone[2]), (None, alone[3]), (7, alone[0]), (None, alone[2])]
    texts += [(None, f"{prose(80, 90, 5000)} {shared}"), (None, f"{prose(81, 90, 5000)} {shared}"), (None, f"{prose(82, 90, 5000)} {item}"), (7, None)]
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(i, t, i) for i, t in texts], "doc_id bigint, text string, _row bigint")
    for stage in (corpus_pipeline.near_duplicates, corpus_pipeline.repeated_strings, corpus_pipeline.benchmark_leaks):
        path = str(tmp_path / stage.__name__)
        docs.write.parquet(path)
        docs = stage(spark, spark.read.parquet(path), str(tmp_path))
    kept = Counter((r["doc_id"], r["text"]) for r in docs.collect())
    assert all(kept[i, t] == 1 for i, t in texts[:4]) and kept[7, None] == 1
    assert sum(shared in (t or "") for _, t in kept) == 1 and len(kept) == 7
