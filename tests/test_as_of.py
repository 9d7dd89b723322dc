import datetime as dt
import random

import pytest

from tiermart.operators import as_of

START = dt.datetime(2026, 1, 1)


@pytest.mark.parametrize("block", [1, 3600, 10**9])
def test_each_row_meets_the_version_known_at_its_time(spark, monkeypatch, block):
    monkeypatch.setattr(as_of, "BLOCK", block)
    rng = random.Random(6)

    def moment():
        return rng.choice([None, *[START + dt.timedelta(minutes=20 * i) for i in range(40)]])

    keys = ["hot"] * 6 + ["a", "b", "c", None]
    versions = [(rng.choice(keys[:-2] + [None]), rng.choice([None, 1, 2, 3, 4]), moment(), rng.choice([None, 5, 6, 7])) for _ in range(120)]
    rows = [(i, rng.choice(keys), moment()) for i in range(200)]
    got = as_of.as_of(
        spark.createDataFrame(rows, "id INT, k STRING, at TIMESTAMP"), "at",
        spark.createDataFrame(versions, "k STRING, seq INT, since TIMESTAMP, price INT"), "since", ["k"], ["seq"], ["price"],
    )

    def rank(v):
        return [(x is not None, x or START if isinstance(x, dt.datetime) else x or 0) for x in (v[1], v[1], v[2], v[3])]

    want = []
    for i, key, at in rows:
        known = [v for v in versions if key is not None and v[0] == key and at is not None and v[2] is not None and v[2] <= at]
        want.append((i, key, at, max(known, key=rank)[3] if known else None))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == want
