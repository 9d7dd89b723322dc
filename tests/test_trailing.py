"""Trailing distinct counts against a brute-force count."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tiermart.operators.trailing import trailing_distinct

D0 = dt.date(2020, 1, 1)

events = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 5), st.integers(0, 40)),
    min_size=1, max_size=40,
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=events, days=st.integers(1, 10), include_current=st.booleans(),
       anchors=st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 50)), min_size=1, max_size=10))
def test_matches_brute_force(spark, rows, days, include_current, anchors):
    data = [(g, v if v < 5 else None, D0 + dt.timedelta(days=d)) for g, v, d in rows]
    df = spark.createDataFrame(data, "g STRING, v INT, d DATE")
    a = spark.createDataFrame([(g, D0 + dt.timedelta(days=d)) for g, d in anchors], "g STRING, at DATE")
    got = {(r["g"], r["at"]): r["n"] for r in
           trailing_distinct(df, "d", "v", a, "at", days, include_current, ["g"], "n").collect()}
    lo, hi = (0, days - 1) if include_current else (1, days)
    for g, at in {(g, D0 + dt.timedelta(days=d)) for g, d in anchors}:
        want = len({v for gg, v, d in data if gg == g and v is not None
                    and at - dt.timedelta(days=hi) <= d <= at - dt.timedelta(days=lo)})
        assert got[(g, at)] == want
