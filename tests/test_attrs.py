import json

import pytest
from shoplane.plans import feed
from tests.oracle import assert_same

# Made-up attribute documents covering every mismatch shape.
DOCS = [
    ('{"sku":"a","qty":1,"cents":2147483647,"coupon":"x"}', ("a", 1, 2147483647, "x"), False),
    ('{"cents":2147483648,"sku":"a"}', ("a", None, None, None), True),
    ('{"sku":"a","cents":2147483648}', ("a", None, None, None), True),
    ('{"sku":"a","qty":"7"}', ("a", None, None, None), True),
    ('{"sku":"a","qty":1.5}', ("a", None, None, None), True),
    ('{"sku":"a","qty":null}', ("a", None, None, None), False),
    ('{"sku":"a"}', ("a", None, None, None), False),
    ('{"sku":5,"qty":1}', ("5", 1, None, None), False),
    ('{"sku":"a",', (None, None, None, None), True),
    ("", (None, None, None, None), False),
    (None, (None, None, None, None), False),
    ('  {"sku":"z", "coupon": {"a": [1, 2]}}\n', ("z", None, None, '{"a":[1,2]}'), False),
    ('{"sku":"\\u00e9"}', ("é", None, None, None), False),
    ('{"SKU":"u","extra":"ünïcode"}', (None, None, None, None), False),
    ("   ", (None, None, None, None), True),
]


def _docs(spark):
    return spark.createDataFrame([(i, d) for i, (d, _f, _c) in enumerate(DOCS)], "i int, doc string")


def _python_quality(docs):
    """Brute-force field quality with the standard-library JSON parser."""
    out = {"(document)": [0, 0, 0]}
    fields = ["sku", "qty", "cents", "coupon"]
    for f in fields:
        out[f] = [0, 0, 0]
    for d in docs:
        obj = None
        if d is None or d == "":
            out["(document)"][1] += 1
        else:
            try:
                obj = json.loads(d)
            except ValueError:
                obj = None
            if isinstance(obj, dict):
                out["(document)"][0] += 1
            else:
                obj = None
                out["(document)"][2] += 1
        for f in fields:
            if obj is None:
                continue
            if obj.get(f) is None:
                out[f][1] += 1
            elif f in ("qty", "cents") and not (
                type(obj[f]) is int and -(2**31) <= obj[f] < 2**31
            ):
                out[f][2] += 1
            else:
                out[f][0] += 1
    return out


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_line_landing_merge_idempotent(spark, data_root, which, tmp_path):
    d = f"{data_root}/{which}"
    target = str(tmp_path / "landed")
    assert_same(feed.line_landing_merge(spark, d, target), d, feed.LINE_LANDING_MERGE_SQL)
    decoded = feed.decoded_lines(spark, d)
    feed.land_lines(spark, decoded.filter("line_id % 3 = 2"), target)
    feed.land_lines(spark, decoded, target)
    assert_same(spark.read.parquet(target).select(*feed.LANDED_COLUMNS), d, feed.LINE_LANDING_MERGE_SQL)
    q = spark.read.parquet(f"{target}_quarantine")
    assert q.count() == decoded.filter("error IS NOT NULL").count()
