"""Sessions, completeness alerts and feed health don't depend on how rows arrive."""

import datetime as dt
import os
import random

import pytest

from tests.test_streaming import land, rows, split_feed
from tiermart.sources.lake import Lakehouse
from tiermart.streaming.feed_completeness import arrivals, completeness_alerts, merged, overdue
from tiermart.streaming.feed_health import FEEDS, feed_health
from tiermart.streaming.order_sessions import order_sessions, sessions

T0 = dt.datetime(2026, 1, 1)


@pytest.mark.parametrize("job,feeds", [
    (order_sessions, ["order_feed"]), (completeness_alerts, ["order_feed", "lineitem_feed"]), (feed_health, FEEDS)])
def test_late_files_and_restarts_give_the_same_rows(spark, sf0001, scratch, job, feeds):
    once = job(spark, sf0001, Lakehouse(spark, os.path.join(scratch, "once")))
    src, lake = os.path.join(scratch, "src"), Lakehouse(spark, os.path.join(scratch, "lake"))
    parts = [split_feed(sf0001, src, name, 3) for name in feeds]
    for i in (2, 0, 1):  # the newest rows first
        land([p[i] for p in parts])
        got = job(spark, src, lake)
    assert rows(got) == rows(once) and rows(once)
    assert rows(job(spark, src, lake)) == rows(once)


def test_sessions_equal_a_plain_count(spark):
    rng = random.Random(5)
    # made-up changes; gaps of exactly a day and copies occur
    hours = [0, 1, 20, 24, 25, 48, 49, 72, 97, 98, 121, 200]
    changes = [(rng.randrange(3), rng.randrange(4), T0 + dt.timedelta(hours=rng.choice(hours)), rng.randrange(2)) for _ in range(60)]
    want = []
    for customer in range(3):
        found = sorted({c for c in changes if c[0] == customer}, key=lambda c: c[2])
        for change in found:
            if want and want[-1][0] == customer and change[2] - want[-1][1][-1][2] <= dt.timedelta(hours=24):
                want[-1][1].append(change)
            else:
                want.append((customer, [change]))
    df = spark.createDataFrame(changes, "o_custkey BIGINT, o_orderkey BIGINT, ingested_at TIMESTAMP, content BIGINT")
    got = sorted(map(tuple, sessions(df).collect()))
    assert got == sorted((c, s[0][2], s[-1][2], len(s), len({o[1] for o in s})) for c, s in want)


def test_alerts_wait_thirty_days_and_no_longer_than_both_feeds_reach(spark):
    def feed(key, seen):
        return spark.createDataFrame([(k, T0 + dt.timedelta(hours=h)) for k, h in seen], f"{key} BIGINT, ingested_at TIMESTAMP")

    orders = feed("o_orderkey", [(1, 0), (1, 0), (2, 0), (3, 721), (4, 10), (5, 5), (6, 1000), (9, 2000)])
    lines = feed("l_orderkey", [(1, 720), (2, 721), (2, 800), (3, 0), (5, 5), (8, 280), (9, 1000)])
    got = {r["order_key"]: (r["missing"], r["resolved_at"]) for r in overdue(merged(arrivals(orders, lines))).collect()}
    at = lambda h: T0 + dt.timedelta(hours=h)
    assert got == {2: ("lines", at(721)), 3: ("order", at(721)), 4: ("lines", None), 8: ("order", None)}
    assert overdue(merged(arrivals(orders, lines.limit(0)))).count() == 0
