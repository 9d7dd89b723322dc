"""Latest row per key: tie-breaks, NULLs, repeats, and independence from
batching and arrival order."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tiermart.operators.latest import latest_per_key, merge_latest

SCHEMA = "k BIGINT, v STRING, change_seq BIGINT, ingested_at TIMESTAMP"
T0 = dt.datetime(2026, 1, 5)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_highest_sequence_wins_and_null_ranks_lowest(spark):
    df = spark.createDataFrame(
        [(1, "old", 1, T0), (1, "new", 2, T0), (1, "none", None, T0 + dt.timedelta(days=3))], SCHEMA
    )
    assert _rows(latest_per_key(df, ["k"])) == [(1, "new", 2, T0)]


def test_tie_on_sequence_goes_to_later_arrival_then_greater_row(spark):
    later = T0 + dt.timedelta(hours=1)
    df = spark.createDataFrame([(1, "a", 5, T0), (1, "b", 5, later), (2, "x", 5, T0), (2, "y", 5, T0)], SCHEMA)
    assert _rows(latest_per_key(df, ["k"])) == [(1, "b", 5, later), (2, "y", 5, T0)]


def test_null_value_ranks_below_any_value_in_tie_break(spark):
    df = spark.createDataFrame([(1, None, 5, T0), (1, "", 5, T0)], SCHEMA)
    assert _rows(latest_per_key(df, ["k"])) == [(1, "", 5, T0)]


def test_repeated_rows_collapse_and_null_key_is_one_group(spark):
    df = spark.createDataFrame([(None, "a", 1, T0), (None, "a", 1, T0), (None, "b", 2, T0)], SCHEMA)
    assert _rows(latest_per_key(df, ["k"])) == [(None, "b", 2, T0)]


def test_late_lower_sequence_loses_across_batches(spark):
    # key 1 with sequence 2, then 1 in a later batch, then 2 again
    batches = [[(1, "two", 2, T0)], [(1, "one", 1, T0)], [(1, "two", 2, T0)]]
    target = spark.createDataFrame([], SCHEMA)
    for b in batches:
        target = merge_latest(target, spark.createDataFrame(b, SCHEMA), ["k"])
        assert _rows(target) == [(1, "two", 2, T0)]


row = st.tuples(
    st.integers(0, 4),
    st.sampled_from(["a", "b", "c", None]),
    st.one_of(st.none(), st.integers(0, 3)),
    st.integers(0, 2),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=25), cuts=st.lists(st.integers(0, 25), max_size=3), data=st.data())
def test_any_split_and_order_gives_the_same_table(spark, rows, cuts, data):
    full = [(k, v, s, T0 + dt.timedelta(hours=h)) for k, v, s, h in rows]
    order = data.draw(st.permutations(full))
    bounds = sorted({0, len(order), *[min(c, len(order)) for c in cuts]})
    target = spark.createDataFrame([], SCHEMA)
    for lo, hi in zip(bounds, bounds[1:]):
        target = merge_latest(target, spark.createDataFrame(order[lo:hi], SCHEMA), ["k"])
    expected = latest_per_key(spark.createDataFrame(full, SCHEMA), ["k"])
    assert _rows(target) == _rows(expected)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=20), cut=st.integers(0, 20), replay=st.booleans())
def test_stored_merges_in_any_split_with_replays(spark, rows, cut, replay):
    import tempfile

    from tiermart.sources.lake import SnapshotTable

    full = [(k, v, s, T0 + dt.timedelta(hours=h)) for k, v, s, h in rows]
    table = SnapshotTable(spark, tempfile.mkdtemp(prefix="tiermart-merges-") + "/t")
    batches = [full[:cut], full[cut:]]
    if replay:
        batches.append(full[:cut])  # a batch applied again after a failure
    for b in batches:
        if b:
            table.merge(spark.createDataFrame(b, SCHEMA), ["k"], ["change_seq", "ingested_at"])
    got = table.read_or_empty(spark.createDataFrame([], SCHEMA).schema)
    assert _rows(got) == _rows(latest_per_key(spark.createDataFrame(full, SCHEMA), ["k"]))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=25))
def test_leaving_out_unused_columns_changes_no_row(spark, rows):
    schema = "k BIGINT, v STRING, w STRING, change_seq BIGINT, ingested_at TIMESTAMP"
    df = spark.createDataFrame([(k, v, str(h), s, T0) for k, v, s, h in rows], schema)
    short = latest_per_key(df, ["k"], used=["v"])
    assert short.columns == ["k", "v"]
    assert _rows(short) == _rows(latest_per_key(df, ["k"]).select("k", "v"))
