import numpy as np

from shoplane.llm.whitening import whiten

SCHEMA = "vec_id bigint, embedding array<float>, x string, row int, ids int"


def vectors(n: int, d: int = 5) -> np.ndarray:
    rng = np.random.default_rng(3)
    return (rng.normal(size=(n, d)) @ rng.normal(size=(d, d)) + 1).astype(np.float32)


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], "x", 0, 1) for i, v in rows], SCHEMA).repartition(3)


def test_whitening_equals_a_local_one(spark):
    found = vectors(700)
    nan = float("nan")
    odd = [(900, None), (901, []), (902, [1, None, 1, 1, 1]), (903, [1, nan, 1, 1, 1]), (904, [float("inf")] * 5), (905, [1.0, 2.0])]
    # One vector holds a third of all rows; one id occurs twice, one is null.
    rows = [*enumerate(found), *((i, found[0]) for i in range(1000, 1350)), (3, found[3]), (None, found[4])]
    got = whiten(table(spark, rows + odd), components=3).collect()
    assert len(got) == len(rows)

    x = np.floor(256 * found.astype(float)).astype(int)
    x = np.unique(x, axis=0)
    n, sums = len(x), x.sum(0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1][:3], axes[:, ::-1][:, :3]
    signs = None
    for r in sorted(got, key=lambda r: r["vec_id"] or 0):
        v = np.floor(256 * found[r["vec_id"] if r["vec_id"] is not None and r["vec_id"] < 1000 else 4 if r["vec_id"] is None else 0].astype(float)).astype(int)
        z = (v - sums / n) @ axes / np.sqrt(values)
        signs = np.sign(z * r["whitened"]) if signs is None else signs
        assert np.allclose(z * signs, r["whitened"], atol=1e-9)
        assert r["n"] == n and r["deviation"] == sum(int(c) ** 2 for c in n * v - sums)
        assert np.allclose(r["explained"], values / np.trace(np.cov(x.T, bias=True))) and r["identity_error"] < 1e-9


def test_vectors_that_span_less_than_asked(spark):
    line = [(i, [i, 2 * i, 0.5]) for i in range(9)]
    got = whiten(table(spark, line), components=3).collect()
    assert {len(r["whitened"]) for r in got} == {1} and np.isclose(got[0]["explained"][0], 1)
    assert whiten(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])]), components=2).count() == 0
    assert whiten(table(spark, [(1, None)]), components=2).count() == 0
    assert whiten(table(spark, line).limit(0), components=2).count() == 0
