import os
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tiermart.llm import packing
from tiermart.operators.ranks import numbered

# Odd texts, made up for the test: control marks, other white space, long strings.
TEXTS = [None, "", " \n ", "It's 12 o'clock", "a\x1cb\x85c d e", "Ẹ́́ ΑΣ İ ǅ", "<|endoftext|> x<|startoftext|>y", "z" * 70_000, "one two " * 3000, "日本語 😀"]


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("Length", F.lit("own"))


def _file():
    with open(packing.tokenizer_file(), encoding="utf-8") as f:
        return f.read()


def test_pieces_hold_the_ids_of_whole_texts(spark, data_root):
    real = [r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()]
    texts, library = TEXTS + real, Tokenizer.from_str(_file())
    rows = packing.token_pieces(_docs(spark, texts), _file(), 1000).orderBy("doc_id", "piece").collect()
    read = {i: [] for i in range(len(texts))}
    for row in rows:
        assert (row.start, row.piece) == (len(read[row.doc_id]), row.start // 1000)
        assert row.length == len(row.ids) // 4 <= 1000
        read[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    for i, text in enumerate(texts):
        assert read[i] == library.encode(text or "", add_special_tokens=False).ids + [0]


def test_learning_does_not_go_through_all_that_is_known():
    class Known(packing._Ids):
        def keys(self):
            raise AssertionError("all remembered strings are read")

    known, library = Known(_file()), Tokenizer.from_str(_file())
    for words in ({b"Apple.", b"pear"}, {b"pear", b"PLUM?!", b"x1"}):
        known.learn(words)
    assert sorted(known) == [b"Apple.", b"PLUM?!", b"pear", b"x1"]
    for word, ids in known.items():
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(word.decode(), add_special_tokens=False).ids


def _check_places(rows, capacity):
    spans = {}
    for row in rows:
        spans.setdefault(row.sequence_id, []).append((row.offset, row.offset + row.length))
    for taken in spans.values():
        taken.sort()
        assert taken[0][0] == 0 and taken[-1][1] <= capacity
        assert all(a[1] == b[0] for a, b in zip(taken, taken[1:]))
    return len(spans)


def test_sequences_are_full_and_without_gaps(spark):
    lengths = np.minimum(np.random.default_rng(1).geometric(0.02, 20_000), 256)
    rows = [(i // 2, 0, int(n), "x") for i, n in enumerate(lengths)] + [(None, 0, 5, None)] * 3
    pieces = spark.createDataFrame(rows, "doc_id bigint, piece int, length bigint, Offset string")
    got = packing.pack(pieces, 256).collect()
    assert Counter((r.doc_id, r.length) for r in got) == Counter((d, n) for d, _, n, _ in rows)
    assert _check_places(got, 256) <= 1.002 * sum(r[2] for r in rows) / 256 + 1
    assert packing.pack(pieces.limit(0), 256).count() == 0


def test_plan_places_every_piece():
    rng = np.random.default_rng(2)
    for scale in (0, 1, 50, 10**9):
        counts = rng.integers(0, scale + 1, 65) * (rng.random(65) < 0.5)
        counts[0] = 0
        plan = packing.fill_up(counts, packing.solve_program(counts))
        placed = np.zeros_like(counts)
        for filling, use in plan:
            assert use > 0 and sum(filling) <= 64
            np.add.at(placed, list(filling), use)
        assert (placed == counts).all()


def test_rows_are_numbered_in_groups(spark):
    rows = spark.range(5000).select(
        F.when(F.col("id") % 3 == 0, "hot").otherwise((F.col("id") % 50).cast("string")).alias("name"), F.pmod(F.xxhash64("id"), F.lit(900)).alias("v")
    )
    groups = {}
    for row in numbered(rows, "name", ["v"], "test").collect():
        groups.setdefault(row.name, []).append((row.position, row.v, row.size))
    assert sum(map(len, groups.values())) == 5000
    for found in groups.values():
        found.sort()
        assert [p for p, _, _ in found] == list(range(len(found))) and {s for *_, s in found} == {len(found)}
        assert [v for _, v, _ in found] == sorted(v for _, v, _ in found)


def test_documents_are_packed_whole(spark, data_root):
    rows = packing.packed_documents(spark, os.path.join(data_root, "sf0.001")).collect()
    assert len({r.doc_id for r in rows}) == 200
    assert _check_places(rows, packing.CAPACITY) <= sum(r.length for r in rows) // packing.CAPACITY + 2
