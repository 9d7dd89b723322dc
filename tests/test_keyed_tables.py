"""Keyed tables stay whole after lost writers and in later runs."""

import datetime as dt
import os

from tiermart.plans.order_system import SPECS
from tiermart.sources.lake import Lakehouse, SnapshotTable
from tiermart.sources.tables import read_table
from tiermart.streaming.silver import SilverFlow

SCHEMA = "k BIGINT, v STRING, change_seq BIGINT, ingested_at TIMESTAMP"
ORDER = ("change_seq", "ingested_at")


def batch(spark, keys, value, seq):
    return spark.createDataFrame([(k, value, seq, dt.datetime(2026, 1, 1)) for k in keys], SCHEMA)


def content(df):
    return sorted((r["k"], r["v"]) for r in df.collect())


def test_a_lost_writer_leaves_the_table_as_it_was(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/t")
    table.merge(batch(spark, range(20), "old", 1), ["k"], ORDER)
    # made-up leftover of a write that never finished
    batch(spark, [1], "half", 9).write.parquet(f"{scratch}/t/version-{2:020d}-lost")
    os.remove(f"{scratch}/t/version-{2:020d}-lost/_SUCCESS")
    assert content(table.read()) == [(k, "old") for k in range(20)]
    got = table.merge(batch(spark, range(10, 24), "new", 2), ["k"], ORDER)
    assert content(got) == [(k, "old" if k < 10 else "new") for k in range(24)]
    assert table.versions() == [1, 3]


def test_a_later_flow_continues_the_table(spark, sf0001, scratch):
    feed = read_table(spark, sf0001, "customer_feed")
    lake = Lakehouse(spark, os.path.join(scratch, "lake"), namespace_prefix="layout_")
    SilverFlow(lake, SPECS["customer_feed"]).process_batch(feed.where("c_custkey % 2 = 0"), 0)
    flow = SilverFlow(lake, SPECS["customer_feed"])
    flow.process_batch(feed.where("c_custkey % 2 = 1"), 1)
    assert flow.read(feed.schema).count() == feed.select("c_custkey").distinct().count()
    assert spark.table("layout_silver.customer").count() == flow.read(feed.schema).count()
