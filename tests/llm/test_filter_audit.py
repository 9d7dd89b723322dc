import random
import re
from itertools import permutations

import pytest

from tiermart.llm import filter_audit


def failures(row, rows):
    text = row[2] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": row[0] is not None and any(r[0] is not None and r[0] < row[0] and (r[2] or "") == text for r in rows),
    }
    return {name for name, failed in tests.items() if failed}


def plain_audit(rows, labels):
    failed = [failures(r, rows) for r in rows]
    result, total = {}, {}
    for part in {r[1] or "" for r in rows}:
        docs = [(r[0], f) for r, f in zip(rows, failed) if (r[1] or "") == part]
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                total[part, name] = total.get((part, name), 0) + len(gone)
                good, toxic = (sum(labels.get(d[0], (0, 0))[i] == 1 for d in gone) for i in (0, 1))
                failing = [d for d in docs if name in d[1]]
                counts = len(left), len(gone), len(failing) - len(gone), sum(d[1] == {name} for d in docs), good, toxic
                result[part, "".join(order), step] = *counts, name
    return {k: (*v[:-1], total[k[0], v[-1]]) for k, v in result.items()}


def texts():
    rng = random.Random(5)
    some = [" ".join(f"w{rng.randrange(n)}" for _ in range(rng.choice([150, 199, 200, 260]))) for n in (20, 90, 1000) for _ in range(8)]
    some += [t.replace("w1", "W1") for t in some[:12]] + [t + " a#b" for t in some[8:20]] + [None, "", " \n", "É Ü" * 300, "x" * 300_000]
    return [rng.choice(some) for _ in range(180)] + some


@pytest.mark.parametrize("counters", [1 << 31, 8])
def test_audit_matches_running_every_order(spark, monkeypatch, counters):
    monkeypatch.setattr(filter_audit, "MAX_COUNTERS", counters)
    rows = [(i, ["web", "books", None, ""][i % 7 % 4], t) for i, t in enumerate(texts())]
    rows += [rows[3], (3, "web", "other text"), (None, "web", rows[0][2])]
    labels = {i: (i % 3 % 2, 1 if i % 5 == 0 else None) for i in range(0, 200, 2)}
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    table = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id bigint, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit(docs, table).collect()}
    assert got == plain_audit(rows, labels)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, source string, text string")
    assert filter_audit.audit(docs, spark.createDataFrame([], "doc_id bigint, quality int, toxic int")).count() == 0


def test_unique_texts_are_cleared_by_their_counters(spark):
    keys = spark.range(20_000).selectExpr("xxhash64(id) AS key")
    shared = filter_audit.shared_counters(keys.unionAll(keys.limit(100)), 1 << 18)
    assert len(shared) == 1 << 15 and 0.01 < sum(int(b).bit_count() for b in shared) / (1 << 18) < 0.05
