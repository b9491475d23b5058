"""Reproducible stand-in shop events, with the producer's distributions.

Each event is a pure function of its id and a seed, through the seeded MD5
hash of :mod:`shoplane.functions.hashing` (one hash per field), so the same
ids give the same events under any partitioning, in batch or in a stream:

* ts: uniform milliseconds from 2024-01-01 00:00:00.000 to 2024-01-31
  23:59:59.000 UTC, both ends included;
* customer_id: ``CId1`` .. ``CId<customers>``; product_id: ``PId1`` .. ``PId<products>``;
* event_type: one of the four producer types, uniform;
* price: uniform in [0, max_price), 53 bits of the hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.functions.hashing import seeded_hash

# The producer's event types, in the producer's order.
EVENT_TYPES = ["AddToCart", "Purchase", "PageView", "RemoveFromCart"]
# 2024-01-01 00:00:00.000 UTC in epoch milliseconds.
START_MS = 1704067200000
# Milliseconds from the start to 2024-01-31 23:59:59.000, plus one (both ends included).
SPAN_MS = 2678399001
PRICE_BITS = 53


def generate_events(
    ids: DataFrame,
    id_col: str = "event_id",
    seed: int = 42,
    customers: int = 100,
    products: int = 10000,
    max_price: float = 100.0,
) -> DataFrame:
    """One synthetic event per row of ``ids``: event_id, ts, customer_id, event_type, product_id, price."""
    key = F.col(id_col)

    def h(tag: str):
        return seeded_hash(seed, tag, key)

    scale = float(1 << PRICE_BITS)
    return ids.select(
        key.cast("bigint").alias("event_id"),
        F.timestamp_millis(F.lit(START_MS) + F.pmod(h("ts"), F.lit(SPAN_MS))).alias("ts"),
        F.concat(F.lit("CId"), (F.pmod(h("customer"), F.lit(customers)) + 1).cast("string")).alias("customer_id"),
        F.element_at(F.array(*[F.lit(t) for t in EVENT_TYPES]), (F.pmod(h("type"), F.lit(len(EVENT_TYPES))) + 1).cast("int")).alias("event_type"),
        F.concat(F.lit("PId"), (F.pmod(h("product"), F.lit(products)) + 1).cast("string")).alias("product_id"),
        ((F.pmod(h("price"), F.lit(1 << PRICE_BITS)).cast("double") / F.lit(scale)) * F.lit(max_price)).alias("price"),
    )


def synthetic_events_sql(seed: int = 42) -> str:
    """DuckDB statement of :func:`generate_events` over the ids of ``shop_events``."""
    def h(tag: str) -> str:
        return f"('0x' || substr(md5('{seed}:{tag}:' || CAST(event_id AS VARCHAR)), 1, 15))::BIGINT"

    return f"""
SELECT event_id,
  timezone('UTC', epoch_ms({START_MS} + {h('ts')} % {SPAN_MS})) AS ts,
  'CId' || CAST({h('customer')} % 100 + 1 AS VARCHAR) AS customer_id,
  ['AddToCart', 'Purchase', 'PageView', 'RemoveFromCart'][{h('type')} % 4 + 1] AS event_type,
  'PId' || CAST({h('product')} % 10000 + 1 AS VARCHAR) AS product_id,
  (CAST({h('price')} % 9007199254740992 AS DOUBLE) / 9007199254740992.0) * 100.0 AS price
FROM shop_events
"""
