import pytest

from shoplane.plans import feed
from tests.oracle import assert_same

CASES = [
    (feed.event_type_summary, feed.EVENT_TYPE_SUMMARY_SQL),
    (feed.event_line_decode, feed.EVENT_LINE_DECODE_SQL),
    (feed.event_line_rejects, feed.EVENT_LINE_REJECTS_SQL),
    (feed.feed_health, feed.FEED_HEALTH_SQL),
    (feed.late_event_report, feed.LATE_EVENT_REPORT_SQL),
    (feed.redelivery_report, feed.REDELIVERY_REPORT_SQL),
    (feed.unknown_event_types, feed.UNKNOWN_EVENT_TYPES_SQL),
    (feed.customer_activity_from_feed, feed.CUSTOMER_ACTIVITY_FROM_FEED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_feed_jobs_match_sql(spark, data_root, job, sql, which):
    data_dir = f"{data_root}/{which}"
    assert_same(job(spark, data_dir), data_dir, sql)


def test_decode_covers_every_line_once(spark, sf001):
    d = feed.event_line_decode(spark, sf001)
    total = d.count()
    assert d.select("line_id").distinct().count() == total
    accepted = d.filter("error IS NULL").count()
    rejected = feed.event_line_rejects(spark, sf001).count()
    assert accepted + rejected == total


def test_summary_law(spark, sf001):
    d = feed.event_line_decode(spark, sf001)
    s = feed.event_type_summary(spark, sf001)
    assert sum(r.events for r in s.collect()) == d.filter("error IS NULL").count()


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_arrival_lag_profile_within_rank_bound(spark, data_root, which):
    import math

    from tests.oracle import duck

    d = f"{data_root}/{which}"
    con = duck(d)
    con.execute(f"CREATE VIEW decoded AS {feed.DECODED_LINES_SQL}")
    for r in feed.arrival_lag_profile(spark, d).collect():
        lags = sorted(x for (x,) in con.execute(
            "SELECT epoch_us(received_at) - epoch_us(ts) FROM decoded "
            "WHERE error IS NULL AND ts IS NOT NULL AND feed = ?", [r.feed]).fetchall())
        n = len(lags)
        assert r.lines == n
        assert r.max_lag_s == lags[-1] / 1e6
        assert r.late_share == sum(1 for x in lags if x > 3_600_000_000) / n
        for q, v in ((0.5, r.p50_lag_s), (0.95, r.p95_lag_s), (0.99, r.p99_lag_s)):
            ranks = [i + 1 for i, x in enumerate(lags) if x / 1e6 == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n + 1
