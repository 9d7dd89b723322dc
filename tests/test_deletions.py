"""Deleted orders leave silver and gold, however their changes arrive."""

import os

import pytest
from pyspark.sql import functions as F

from tests.test_streaming import ALL, land, rows, split_feed
from tiermart.plans.order_system import SPECS
from tiermart.sources.lake import Lakehouse
from tiermart.sources.tables import read_table
from tiermart.streaming import deletions

# Made up for the test: the feed itself has no deletions.
DELETION = "change_seq % 10 = 0"


@pytest.fixture(scope="module")
def changes(spark, sf0001):
    """All order changes that count, as Python rows, by order."""
    found = {}
    feed = read_table(spark, sf0001, "order_feed").withColumn("gone", F.expr(f"coalesce({DELETION}, FALSE)"))
    valid = F.lit(True)
    for rule in SPECS["order_feed"].rules:
        valid = valid & rule.passes()
    for r in feed.where(F.col("gone") | valid).collect():
        rank = [(v is not None, v if v is not None else 0) for v in (r.change_seq, r.ingested_at, *tuple(r)[:-1])]
        found.setdefault(r.o_orderkey, {})[tuple(rank)] = r
    return found


def test_deleted_orders_stay_away(spark, sf0001, scratch, changes):
    source = os.path.join(scratch, "source")
    parts = {name: split_feed(sf0001, source, name, 2) for name in ALL}
    lake = Lakehouse(spark, os.path.join(scratch, "lake"), "deletions_")
    # The later half of each feed arrives first.
    for half in (-1, 0):
        for files in parts.values():
            if half == -1 or len(files) > 1:
                land([files[half]])
        stored = deletions.refresh(spark, source, lake, DELETION)
    latest = {key: versions[max(versions)] for key, versions in changes.items()}
    gone = {key for key, r in latest.items() if r.gone}
    assert gone and {r.o_orderkey for r in stored["orders"].collect()} == set(latest) - gone
    lines = read_table(spark, sf0001, "lineitem_feed").select("l_orderkey", "l_linenumber").distinct().collect()
    kept = sorted(tuple(r) for r in lines if r.l_orderkey not in gone)
    assert sorted(map(tuple, stored["lineitem"].select("l_orderkey", "l_linenumber").collect())) == kept
    assert stored["fact_order"].count() == len(kept)

    report = {r.o_orderkey: r for r in deletions.deletion_report(lake, DELETION).collect()}
    assert set(report) == {key for key, versions in changes.items() if any(r.gone for r in versions.values())}
    for key, r in report.items():
        rank = max(rank for rank, change in changes[key].items() if change.gone)
        deletion = changes[key][rank]
        late = [c for other, c in changes[key].items() if not c.gone and other < rank and c.ingested_at > deletion.ingested_at]
        removed = sum(line.l_orderkey == key for line in lines) if key in gone else 0
        state = "deleted" if key in gone else "restored"
        assert tuple(r) == (key, state, deletion.change_seq, len(late), removed)

    once = Lakehouse(spark, os.path.join(scratch, "once"), "deletions_once_")
    for name, df in deletions.refresh(spark, sf0001, once, DELETION).items():
        assert rows(df) == rows(stored[name])
