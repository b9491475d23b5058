import math

import pytest

from shoplane.plans import shop
from tests.oracle import assert_same, duck

CASES = [
    (shop.customer_activity, shop.CUSTOMER_ACTIVITY_SQL),
    (shop.product_purchase_top, shop.PRODUCT_PURCHASE_TOP_SQL),
    (shop.daily_type_revenue, shop.DAILY_TYPE_REVENUE_SQL),
    (shop.hourly_type_counts, shop.HOURLY_TYPE_COUNTS_SQL),
    (shop.price_stats_by_type, shop.PRICE_STATS_BY_TYPE_SQL),
    (shop.exact_distinct_customers, shop.EXACT_DISTINCT_CUSTOMERS_SQL),
    (shop.customer_key_skew, shop.CUSTOMER_KEY_SKEW_SQL),
    (shop.price_band_histogram, shop.PRICE_BAND_HISTOGRAM_SQL),
    (shop.first_purchase_per_customer, shop.FIRST_PURCHASE_PER_CUSTOMER_SQL),
    (shop.cart_abandonment, shop.CART_ABANDONMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_shop_jobs_match_sql(spark, data_root, job, sql, which):
    data_dir = f"{data_root}/{which}"
    assert_same(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_quantiles_within_rank_bound(spark, data_root, which):
    data_dir = f"{data_root}/{which}"
    con = duck(data_dir)
    for r in shop.approx_price_quantiles(spark, data_dir).collect():
        prices = sorted(p for (p,) in con.execute(
            "SELECT price FROM shop_events WHERE event_type = ?", [r.event_type]).fetchall())
        n = len(prices)
        assert r.events == n
        assert r.p25 <= r.p50 <= r.p75
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, p in enumerate(prices) if p == v]
            assert ranks, v
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_approx_distinct_within_bound(spark, data_root, which):
    data_dir = f"{data_root}/{which}"
    exact = {r.event_type: r for r in shop.exact_distinct_customers(spark, data_dir).collect()}
    for r in shop.approx_distinct_customers(spark, data_dir).collect():
        e = exact[r.event_type]
        assert r.events == e.events
        assert abs(r.customers_approx - e.customers) <= 0.05 * e.customers + 2


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_daily_funnel(spark, data_root, which):
    d = f"{data_root}/{which}"
    assert_same(shop.daily_funnel(spark, d), d, shop.DAILY_FUNNEL_SQL)


def test_customer_retention(spark, sf0001):
    assert_same(shop.customer_retention(spark, sf0001), sf0001, shop.CUSTOMER_RETENTION_SQL)
