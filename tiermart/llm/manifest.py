"""A manifest of a dataset: one digest that depends on every document, and for
each document a proof that it belongs to that digest.

Documents are the leaves of a tree. Sixteen neighbours in order of their ids are
hashed into one node, and so on until one node is left for each source; the
sources are joined into the root in the same way. Whoever holds the root can check
a single document with the digests beside its way up, without the other documents.

A tree is built in blocks. A block keeps each of its levels as one string of
digests, so parents are digests of substrings of a fixed width, and what stands
beside a node is the rest of such a substring. The tops of the blocks are the
leaves of the next blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiermart.operators.ranks import numbered
from tiermart.session import stored

#: Characters of a digest.
DIGEST = 64
#: Nodes that are hashed into one.
RUN = 16
#: Levels of a block, and the leaves it has at most.
LEVELS = 3
BLOCK = RUN**LEVELS

_SIBLINGS = "array<struct<before:binary,after:binary>>"


def record_digest(*columns: Column) -> Column:
    """The digest of a row's values: each as its length in bytes, a colon and the
    value, or ``-`` for NULL, so no two rows are written alike."""
    parts = []
    for column in columns:
        value = column.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _cut(level: Column, begin: Column, nodes: Column) -> Column:
    """``nodes`` digests of a level from the node ``begin`` on."""
    return F.substring(level, (begin * DIGEST + 1).cast("int"), (nodes * DIGEST).cast("int"))


def _parents(level: Column) -> Column:
    last = F.floor((F.octet_length(level) / DIGEST - 1) / RUN).cast("int")
    runs = F.transform(F.sequence(F.lit(0), last), lambda i: F.sha2(_cut(level, i * RUN, F.lit(RUN)), 256))
    return F.array_join(runs, "").cast("binary")


def _beside(level: Column, node: Column) -> Column:
    """What stands in a node's run before and after it."""
    begin = node - node % RUN
    return F.struct(
        _cut(level, begin, node - begin).alias("before"), _cut(level, node + 1, begin + RUN - 1 - node).alias("after")
    )


def _depth() -> Column:
    """Levels above the leaves that a block has, by the nodes of its whole tree."""
    return F.when(F.col("size") > RUN**2, 3).when(F.col("size") > RUN, 2).when(F.col("size") > 1, 1).otherwise(0)


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks with their members and levels, from ``tree``, ``position``, ``size``
    (nodes of the tree), ``digest`` and ``item``. Levels that a small tree doesn't
    have repeat the one below."""
    member = F.struct("position", "digest", "item")
    blocks = (
        nodes.groupBy("tree", "size", F.floor(F.col("position") / BLOCK).alias("block"))
        .agg(F.sort_array(F.collect_list(member)).alias("members"))
        .withColumn("level0", F.array_join("members.digest", "").cast("binary"))
    )
    for i in range(1, LEVELS + 1):
        below = F.col(f"level{i - 1}")
        blocks = blocks.withColumn(f"level{i}", F.when(_depth() >= i, _parents(below)).otherwise(below))
    return stored(blocks, "blocks")


def _ways(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """``tree``, ``item``, its ``siblings`` from the leaf to the last step of
    ``above``, and the other columns of ``above``."""

    def way(member: Column) -> Column:
        node = member["position"] % BLOCK
        steps = [_beside(F.col(f"level{i}"), F.floor(node / RUN**i)) for i in range(LEVELS)]
        return F.struct(member["item"].alias("item"), F.slice(F.array(*steps), F.lit(1), _depth()).alias("siblings"))

    ways = blocks.join(above, ["tree", "block"]).select(*above.columns, F.explode(F.transform("members", way)).alias("way"))
    return ways.select("*", "way.item", F.concat("way.siblings", "above").alias("siblings")).drop("way", "above", "block")


def _above(blocks: DataFrame) -> DataFrame:
    """For every block the siblings ``above`` it up to the ``top`` of its tree."""
    tops = blocks.select(
        "tree",
        F.col("block").alias("position"),
        F.ceil(F.col("size") / BLOCK).alias("size"),
        F.col(f"level{LEVELS}").cast("string").alias("digest"),
        F.struct("block").alias("item"),
    )
    if tops.where("size > 1").isEmpty():
        return tops.select("tree", "item.block", F.array().cast(_SIBLINGS).alias("above"), F.col("digest").alias("top"))
    larger = _blocks(tops)
    return _ways(larger, _above(larger)).select("tree", "item.block", F.col("siblings").alias("above"), "top")


def manifest(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``siblings``, ``subroot`` (of the source) and ``root``.

    ``leaves`` has ``doc_id``, ``source`` and ``leaf``, the digest of the document;
    other columns are carried along, so leave texts out. ``siblings`` lists the
    digests before and after the document's way, from its leaf to the root.

    Leaves are ordered by id, then digest, NULL first; rows without source are a
    source of their own, which comes first. Repeated rows are leaves of their own.
    Columns named like a result are replaced.
    """
    leaves = leaves.drop("siblings", "subroot", "root")
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    rows = leaves.select(tree.alias("tree"), "doc_id", F.col("leaf").alias("digest"), F.struct(*leaves.columns).alias("item"))
    documents = _blocks(numbered(rows, "tree", ["doc_id", "digest"], "leaves"))
    above = stored(_above(documents), "above")

    sources = above.select(F.lit("").alias("tree"), F.col("top").alias("digest"), F.struct("tree").alias("item")).distinct()
    joined = _blocks(numbered(sources, "tree", ["item"], "sources"))
    ends = _ways(joined, _above(joined)).select("item.tree", F.col("siblings").alias("end"), F.col("top").alias("root"))
    above = above.join(ends, "tree").select(
        "tree", "block", F.concat("above", "end").alias("above"), F.col("top").alias("subroot"), "root"
    )
    return _ways(documents, above).select("item.*", "siblings", "subroot", "root")


def proof_digest(siblings: Column) -> Column:
    """The digest of all siblings, from the leaf to the root, left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["before"], s["after"]).cast("string")), ""), 256)


def folded_root(leaf: Column, siblings: Column) -> Column:
    """The root that follows from a document's digest and its siblings. It equals
    the manifest's root only if the document is unchanged."""
    return F.aggregate(
        siblings, leaf, lambda digest, s: F.sha2(F.concat(s["before"], digest.cast("binary"), s["after"]), 256)
    )


def document_leaves(docs: DataFrame) -> DataFrame:
    """``docs`` with ``leaf``, the digest of the columns of a document."""
    return docs.withColumn("leaf", record_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars", "text"))))


def checked(leaves: DataFrame) -> DataFrame:
    """The manifest of ``leaves`` and, per document, whether the copy whose digest
    stands in ``received`` is unchanged: ``folded_root`` and ``verified``.

    A NULL in ``received`` is never verified.
    """
    return (
        manifest(leaves)
        .withColumn("proof_sha256", proof_digest(F.col("siblings")))
        .withColumn("folded_root", folded_root(F.col("received"), F.col("siblings")))
        .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
        .select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")
    )
