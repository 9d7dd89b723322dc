"""The customer history and the order quarantine don't depend on how the feed
arrives."""

import os

from tests.test_streaming import land, rows, split_feed
from tiermart.plans.order_system import SPECS
from tiermart.operators.latest import latest_per_key
from tiermart.sources.lake import Lakehouse
from tiermart.sources.tables import read_table
from tiermart.streaming import customer_history as history
from tiermart.streaming.rejected_orders import quarantine, repair_quarantine, with_broken_rules


def test_history_is_the_same_for_any_arrival(spark, sf001, scratch, monkeypatch):
    feed = read_table(spark, sf001, "customer_feed")
    want = rows(history.validity_ranges(latest_per_key(feed, history.VERSIONS.keys)))
    monkeypatch.setattr(history, "BLOCK", 7)
    src, lake = os.path.join(scratch, "src"), Lakehouse(spark, os.path.join(scratch, "lake"))
    for files in reversed(split_feed(sf001, src, "customer_feed", 3)):
        land([files])
        got = history.customer_history(spark, src, lake)
    assert rows(got) == want
    current = latest_per_key(feed, SPECS["customer_feed"].keys).drop("ingested_at", "change_seq")
    assert rows(got.where("is_current").select(current.columns)) == rows(current)


def test_quarantine_takes_each_row_once(spark, sf001, scratch):
    src, lake = os.path.join(scratch, "src"), Lakehouse(spark, os.path.join(scratch, "lake"))
    for files in split_feed(sf001, src, "order_feed", 2):
        land([files])
        quarantine(spark, src, lake)
    got = quarantine(spark, src, lake)
    assert rows(got) == rows(with_broken_rules(read_table(spark, sf001, "order_feed")))


def test_repairs_change_only_their_orders_and_only_once(spark, scratch):
    import datetime as dt
    from decimal import Decimal

    from tiermart.sources.tables import schema_of

    def change(key, status, priority, seq):  # made-up orders with untidy codes
        return (key, 1, status, Decimal(5), dt.date(2026, 1, 1), priority, "c", 0, None, seq, dt.datetime(2026, 1, 2))

    changes = [
        change(1, "O", "5-LOW", 1), change(1, " o", "5-low ", 2), change(2, "O", "5-LOW", 3), change(2, "f", "5-LOW", 2),
        change(3, "x", "5-LOW", 1), change(4, "p ", "1-urgent", 1), change(4, "p ", "1-urgent", 1), change(5, None, "5-LOW", 1),
        change(6, "\tO", "5-LOW", 1),
    ]
    src, lake = os.path.join(scratch, "src"), Lakehouse(spark, os.path.join(scratch, "lake"))
    spark.createDataFrame(changes, schema_of("order_feed")).write.parquet(os.path.join(src, "order_feed.parquet"))
    for _ in range(2):
        got = repair_quarantine(spark, src, lake)
        assert sorted((r["o_orderkey"], r["o_orderstatus"], r["outcome"]) for r in got.collect() if r["o_orderstatus"]) == [
            (1, " o", "applied"), (2, "f", "outdated"), (3, "x", "not_repairable"), (4, "p ", "applied"), (6, "\tO", "not_repairable")]
        assert got.count() == 6
        silver = lake.snapshot("silver", "orders").read()
        assert sorted((r["o_orderkey"], r["o_orderstatus"], r["change_seq"]) for r in silver.collect()) == [
            (1, "O", 2), (2, "O", 3), (4, "P", 1)]
