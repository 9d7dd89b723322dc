"""Customer master data: validation, keyed upserts and overlays."""

import datetime as dt

from pyspark.sql import functions as F

from tiermart.plans import customer_master as cm

EDITS = "edit_id BIGINT, c_custkey BIGINT, display_name STRING, market_segment STRING, edited_at TIMESTAMP, editor STRING"
FEED = "c_custkey BIGINT, c_name STRING, c_mktsegment STRING"
T = dt.datetime(2026, 3, 1)


def feed(spark):
    return spark.createDataFrame([(1, "Acme", "BUILDING"), (2, "Bolt", "MACHINERY")], FEED)


def test_unknown_key_and_invalid_segment_are_rejected(spark):
    # made-up edits for the test
    edits = spark.createDataFrame([
        (1, 1, "A", "BUILDING", T, "ed"), (2, 9, "Z", "BUILDING", T, "ed"), (3, 2, "B", "RETAIL", T, "ed"),
        (4, 2, "B", "building", T, "ed"), (5, 2, "B", None, T, "ed"), (5, 2, "B", None, T, "ed"),
    ], EDITS)
    got = {r["edit_id"]: (r["accepted"], r["reason"]) for r in cm.validate(edits, feed(spark)).collect()}
    assert got == {1: (True, None), 2: (False, "unknown_customer"), 3: (False, "invalid_segment"),
                   4: (False, "invalid_segment"), 5: (False, "invalid_segment")}


def test_insert_replace_and_null_reset(spark, scratch):
    table = cm.override_table(spark, scratch)
    assert table.load().count() == 0
    assert table.load().columns == ["c_custkey", "display_name", "market_segment", "updated_at"]
    first = spark.createDataFrame([(1, 1, "Acme Corp", "FURNITURE", T, "ed")], EDITS)
    cm.upsert_edits(table, first, feed(spark))
    # a later edit with a NULL name: NULL is stored and the original name shows again
    later = T + dt.timedelta(days=1)
    second = spark.createDataFrame([(2, 1, None, "HOUSEHOLD", later, "ed"), (3, 2, "Bolt Ltd", "BUILDING", later, "ed")], EDITS)
    stored = {r["c_custkey"]: tuple(r)[1:] for r in cm.upsert_edits(table, second, feed(spark)).collect()}
    assert stored == {1: (None, "HOUSEHOLD", later), 2: ("Bolt Ltd", "BUILDING", later)}
    shown = {r["c_custkey"]: (r["display_name"], r["market_segment"]) for r in
             cm.with_overrides(feed(spark), table.load()).collect()}
    assert shown == {1: ("Acme", "HOUSEHOLD"), 2: ("Bolt Ltd", "BUILDING")}


def test_batches_in_order_equal_one_batch(spark, sf001, scratch):
    from tiermart.sources.tables import SourceTables

    t = SourceTables(spark, sf001)
    edits, customers = t.read("customer_edits"), t.read("customer_feed")
    one = sorted(tuple(r) for r in cm.current_overrides(edits, customers).collect())
    table = cm.override_table(spark, scratch)
    cut = edits.agg(F.percentile_approx("edited_at", 0.5)).first()[0]
    cm.upsert_edits(table, edits.where(F.col("edited_at") <= cut), customers)
    got = cm.upsert_edits(table, edits.where(F.col("edited_at") > cut), customers)
    assert sorted(tuple(r) for r in got.collect()) == one
