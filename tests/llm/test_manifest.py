import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tiermart.llm import manifest

DOCS = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    values = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row]
    return digest(*values)


def climb(nodes):
    """The top of the nodes, and the siblings on the way of each."""
    beside, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, owned = [], []
        for at in range(0, len(nodes), 16):
            run = nodes[at : at + 16]
            for i, members in enumerate(owners[at : at + 16]):
                for leaf in members:
                    beside[leaf].append("".join(run[:i] + run[i + 1 :]))
            above.append(digest(*run))
            owned.append(sum(owners[at : at + 16], []))
        nodes, owners = above, owned
    return nodes[0], ["".join(b) for b in beside]


def plain_manifest(rows):
    by_source = {}
    for row in rows:
        by_source.setdefault((row[1] is not None, (row[1] or "").encode()), []).append(row)
    trees = {}
    for source, members in by_source.items():
        leaves = sorted((r[0] is not None, r[0] or 0, plain_leaf(r)) for r in members)
        trees[source] = leaves, *climb([leaf for *_, leaf in leaves])
    root, ends = climb([trees[s][1] for s in sorted(trees)])
    return sorted(
        (leaf, trees[source][1], root, digest(own, end))
        for source, end in zip(sorted(trees), ends)
        for (*_, leaf), own in zip(trees[source][0], trees[source][2])
    )


def sources(sizes):
    rng = random.Random(4)
    rows = [(i, s, rng.choice(["en", None]), i * 7, f"Text é {i}" if i % 5 else None) for s, n in sizes.items() for i in range(n)]
    return [(100 * r[0] + len(r[1] or ""), *r[1:]) for r in rng.sample(rows, len(rows))]


@pytest.mark.parametrize(
    "rows",
    [
        sources({"a": 300, "b": 17, None: 16, "": 1, "é": 257}),
        sources({"one": 1}),
        sources({f"s{i}": 2 for i in range(40)}),
        [(1, "a", "en", 1, "x"), (1, "a", "en", 1, "x"), (None, "a", None, None, ""), (1, "a", "en", 1, "y")],
    ],
)
def test_manifest_matches_a_plain_tree(spark, rows):
    docs = manifest.document_leaves(spark.createDataFrame(rows, DOCS)).withColumn("Root", F.lit(1))
    got = manifest.checked(docs.drop("text").withColumn("received", F.col("leaf"))).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == plain_manifest(rows)
    assert all(r.verified and r.folded_root == r.root for r in got)


def test_large_sources_take_several_blocks(spark):
    rows = sources({"hot": 4200, "cold": 20})
    docs = manifest.document_leaves(spark.createDataFrame(rows, DOCS)).drop("text")
    got = manifest.checked(docs.withColumn("received", F.when(F.col("doc_id") != 303, F.col("leaf")))).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == plain_manifest(rows)
    assert {r.doc_id for r in got if not r.verified} == {303}


def test_no_documents(spark):
    docs = manifest.document_leaves(spark.createDataFrame([], DOCS)).withColumn("received", F.col("leaf"))
    assert manifest.checked(docs.drop("text")).count() == 0
