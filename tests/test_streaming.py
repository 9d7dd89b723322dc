"""Streams: any batching, restarts and replays give the same silver tables;
fail rules abort before writing; bronze appends exactly once."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tiermart.operators.latest import latest_per_key
from tiermart.operators.quality import RuleViolation, expect_or_drop
from tiermart.plans.order_system import SPECS
from tiermart.sources.lake import Lakehouse
from tiermart.sources.tables import MEDALLION_SOURCES, read_table
from tiermart.streaming import medallion
from tiermart.streaming.silver import read_rule_metrics

ALL = MEDALLION_SOURCES + ("customer_edits", "model_runs", "model_versions")


def split_feed(src_dir, dst_dir, name, parts):
    """Write ``name`` as a folder of files split by arrival time; return the
    file paths so a test can add them one run at a time."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    folder = os.path.join(dst_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    if "ingested_at" not in table.column_names:
        return [(table, os.path.join(folder, "part-0.parquet"))]
    ts = table.column("ingested_at")
    qs = pc.quantile(pc.cast(ts, "int64"), q=[i / parts for i in range(1, parts)], interpolation="lower").to_pylist()
    ints = pc.cast(ts, "int64")
    out, lo = [], None
    for i, hi in enumerate(qs + [None]):
        mask = None
        if lo is not None:
            mask = pc.greater(ints, lo)
        if hi is not None:
            m2 = pc.less_equal(ints, int(hi))
            mask = m2 if mask is None else pc.and_(mask, m2)
        out.append((table.filter(mask), os.path.join(folder, f"part-{i}.parquet")))
        lo = int(hi) if hi is not None else None
    return out


def land(files):
    for table, path in files:
        pq.write_table(table, path)


def rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_silver_in_batches_with_restart_equals_one_pass(spark, sf001, scratch):
    src = os.path.join(scratch, "src")
    parts = split_feed(sf001, src, "order_feed", 3)
    land(parts[:2])
    lake = Lakehouse(spark, os.path.join(scratch, "lake"))
    medallion.silver_table(spark, src, "order_feed", lake, max_files_per_trigger=1)
    land(parts[2:])
    got = medallion.silver_table(spark, src, "order_feed", lake, max_files_per_trigger=1)
    spec = SPECS["order_feed"]
    want = latest_per_key(expect_or_drop(read_table(spark, sf001, "order_feed"), spec.rules), spec.keys)
    assert rows(got) == rows(want)
    snap = lake.snapshot("silver", "orders")
    versions = snap.versions()
    # three batches over two runs
    assert versions == [1, 2, 3]
    # a run with no new rows writes nothing
    medallion.silver_table(spark, src, "order_feed", lake, max_files_per_trigger=1)
    assert snap.versions() == versions
    # per-batch counts sum to the whole table's counts
    per_batch = read_rule_metrics(spark, lake).groupBy("rule").sum("passed", "failed").collect()
    total = read_table(spark, sf001, "order_feed").count()
    assert all(r["sum(passed)"] + r["sum(failed)"] == total for r in per_batch)


def test_replayed_batch_changes_nothing(spark, sf001, scratch):
    src = os.path.join(scratch, "src")
    land(split_feed(sf001, src, "customer_feed", 2))
    lake = Lakehouse(spark, os.path.join(scratch, "lake"))
    first = rows(medallion.silver_table(spark, src, "customer_feed", lake, max_files_per_trigger=1))
    flow_snapshot = lake.snapshot("silver", "customer")
    from tiermart.streaming.silver import SilverFlow

    flow = SilverFlow(lake, SPECS["customer_feed"])
    # batch 1 committed already: replaying it, or the whole feed, changes no row
    flow.process_batch(read_table(spark, sf001, "customer_feed").limit(5), 1)
    assert rows(flow_snapshot.read()) == first
    flow.process_batch(read_table(spark, sf001, "customer_feed"), 1)
    assert rows(flow_snapshot.read()) == first


def test_a_write_between_two_batches_loses_neither(spark, sf001, scratch):
    from tiermart.streaming.silver import SilverFlow

    spec = SPECS["customer_feed"]
    feed = read_table(spark, sf001, "customer_feed")
    parts = [feed.where(f"c_custkey % 3 = {i}") for i in range(3)]
    flow = SilverFlow(Lakehouse(spark, os.path.join(scratch, "lake")), spec)
    flow.process_batch(parts[0], 0)
    flow.lake.snapshot("silver", "customer").merge(parts[1], spec.keys, spec.order_by)
    flow.process_batch(parts[2], 1)
    assert rows(flow.read(feed.schema)) == rows(latest_per_key(feed, spec.keys))


def test_a_merge_has_the_memory_for_itself(spark, sf001, scratch, monkeypatch):
    from tiermart.sources.lake import SnapshotTable
    from tiermart.streaming.silver import SilverFlow

    cached, merge = [], SnapshotTable.merge

    def noted(self, changes, *args):
        cached.append("InMemoryRelation" in changes._jdf.queryExecution().withCachedData().toString())
        return merge(self, changes, *args)

    monkeypatch.setattr(SnapshotTable, "merge", noted)
    flow = SilverFlow(Lakehouse(spark, os.path.join(scratch, "lake")), SPECS["customer_feed"])
    flow.process_batch(read_table(spark, sf001, "customer_feed"), 0)
    assert cached == [False]


def test_a_running_pipeline_raises_a_broken_rule(spark, sf001, scratch):
    src = os.path.join(scratch, "src")
    for name in ALL:
        files = split_feed(sf001, src, name, 2)
        if name == "part_feed":
            # parts of size 0, made up for the test
            table, path = files[0]
            sizes = pc.multiply(table.column("p_size"), 0)
            files[0] = table.set_column(table.column_names.index("p_size"), "p_size", pc.cast(sizes, "int32")), path
        land(files)
    lake = Lakehouse(spark, os.path.join(scratch, "lake"), namespace_prefix="broken_")
    pipeline = medallion.refresh(spark, src, lake, trigger="1 second")
    try:
        pipeline.bronze["part_feed"].processAllAvailable()
        with pytest.raises(Exception, match="positive_size"):
            pipeline.silver["part_feed"].processAllAvailable()
        with pytest.raises(RuleViolation, match="positive_size"):
            pipeline.refresh_gold()
        assert not any(q.isActive for q in pipeline.silver.values())
    finally:
        pipeline.stop()
    assert lake.snapshot("gold", "dim_part").versions() == []


def test_fail_rule_aborts_the_batch_and_keeps_the_target(spark, sf001, scratch):
    src = os.path.join(scratch, "src")
    files = split_feed(sf001, src, "part_feed", 2)
    land(files[:1])
    lake = Lakehouse(spark, os.path.join(scratch, "lake"))
    before = rows(medallion.silver_table(spark, src, "part_feed", lake))
    bad, path = files[1]
    # a part of size 0, made up for the test
    sizes = pc.if_else(pc.equal(pc.index_in(bad.column("p_partkey"), bad.column("p_partkey")[:1]), 0),
                       0, bad.column("p_size"))
    bad = bad.set_column(bad.column_names.index("p_size"), "p_size", pc.cast(sizes, "int32"))
    land([(bad, path)])
    with pytest.raises(RuleViolation, match="positive_size"):
        medallion.silver_table(spark, src, "part_feed", lake)
    assert lake.snapshot("silver", "part").versions() == [1]
    assert rows(lake.snapshot("silver", "part").read()) == before


def test_refresh_in_two_halves_equals_one_run(spark, sf001, scratch):
    src = os.path.join(scratch, "src")
    halves = {name: split_feed(sf001, src, name, 2) for name in ALL}
    for files in halves.values():
        land(files[:1])
    lake = Lakehouse(spark, os.path.join(scratch, "lake"), namespace_prefix="halves_")
    medallion.refresh(spark, src, lake)
    for files in halves.values():
        land(files[1:])
    counts = {(r["layer"], r["table_name"]): r["row_count"]
              for r in medallion.refresh(spark, src, lake).collect()}
    one = Lakehouse(spark, os.path.join(scratch, "one"), namespace_prefix="one_")
    once = {(r["layer"], r["table_name"]): r["row_count"] for r in medallion.refresh(spark, sf001, one).collect()}
    assert counts == once
    for name in ("dim_customer", "dim_part", "dim_supplier", "fact_order"):
        assert rows(lake.snapshot("gold", name).read()) == rows(one.snapshot("gold", name).read())
    bronze = spark.table("halves_bronze.order_feed").count()
    assert bronze == read_table(spark, sf001, "order_feed").count()
    # a further run with no new rows changes nothing
    built = lake.snapshot("gold", "fact_order").versions()
    again = {(r["layer"], r["table_name"]): r["row_count"]
             for r in medallion.refresh(spark, src, lake).collect()}
    assert again == counts
    assert lake.snapshot("gold", "fact_order").versions() == built


def test_running_pipeline_picks_up_new_files(spark, sf001, scratch):
    src = os.path.join(scratch, "src")
    halves = {name: split_feed(sf001, src, name, 2) for name in ALL}
    for files in halves.values():
        land(files[:1])
    lake = Lakehouse(spark, os.path.join(scratch, "lake"), namespace_prefix="running_")
    pipeline = medallion.refresh(spark, src, lake, trigger="1 second")
    try:
        for files in halves.values():
            land(files[1:])
        for q in pipeline.bronze.values():
            q.processAllAvailable()
        for q in pipeline.silver.values():
            q.processAllAvailable()
        gold = pipeline.refresh_gold()
        assert spark.table("running_bronze.order_feed").count() == read_table(spark, sf001, "order_feed").count()
    finally:
        pipeline.stop()
    spec = SPECS["lineitem_feed"]
    want = latest_per_key(read_table(spark, sf001, "lineitem_feed"), spec.keys).count()
    assert gold["fact_order"].count() == want


def test_replaced_versions_stay_until_their_retention_ends(spark, sf001, scratch):
    src = os.path.join(scratch, "src")
    land(split_feed(sf001, src, "customer_feed", 3))
    lake = Lakehouse(spark, os.path.join(scratch, "lake"))
    got = medallion.silver_table(spark, src, "customer_feed", lake, max_files_per_trigger=1)
    spec = SPECS["customer_feed"]
    assert rows(got) == rows(latest_per_key(read_table(spark, sf001, "customer_feed"), spec.keys))
    snapshot = lake.snapshot("silver", "customer")
    assert snapshot.versions() == [1, 2, 3]
    for _ in range(2):
        snapshot.write_next(got)
    snapshot.prune_own()
    assert snapshot.versions() == [1, 2, 3, 4, 5]
    # only versions that this object wrote and replaced are removed
    snapshot.prune_own(min_age=0)
    assert snapshot.versions() == [1, 2, 3, 5]
