"""Near-duplicate documents by SimHash.

A fingerprint has 64 bits; two documents are linked if theirs differ in few
bits. Bits that differ spoil at most as many of the eight byte positions, so
linked fingerprints agree in a guaranteed number of them. An inverted index
lists fingerprints by the bytes at that many positions; the pairs it finds are
tallied for shared positional bytes and then compared bit by bit.

Documents with one fingerprint are one node of the link graph, however many
they are.

Joins on fingerprints and index keys are merge joins: Spark takes these tables for
smaller than they are, because a fingerprint becomes many rows and repeated numbers
take little room in files, and would gather them on the driver to broadcast them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermart.llm.components import components
from tiermart.llm.texts import read
from tiermart.session import stored

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Shingles that are hashed before their bits are tallied.
BLOCK = 1 << 16

#: The bits of every byte value, highest first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit number.

    Words are split at ASCII white space, A-Z in lower case. A bit is set if
    it is set in more than half of the shingles' hashes. A text with fewer
    words is one shingle; a NULL or empty one has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    if len(words) > shingle_words:
        starts, ends = starts[: len(words) - shingle_words + 1], ends[shingle_words - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest, ones = xxhash.xxh64_digest, np.zeros((8, 64), np.int64)[0]
    offsets = np.arange(8, dtype=np.int64) * 256
    for at in range(0, len(starts), BLOCK):
        spans = zip(starts[at : at + BLOCK].tolist(), ends[at : at + BLOCK].tolist())
        hashes = np.frombuffer(b"".join([digest(line[a:b], SEED) for a, b in spans]), np.uint8).reshape(-1, 8)
        tally = np.bincount((hashes + offsets).ravel(), minlength=2048).reshape(8, 256)
        ones = ones + (tally @ _BITS).ravel()
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with ``fingerprint``; a column of that name is replaced."""

    @F.pandas_udf("bigint")
    def fingerprints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle_words) for t in batch], dtype="int64")

    return docs.withColumn("fingerprint", fingerprints("text"))


#: Fingerprints under one index key that are compared pair by pair; larger
#: groups are linked through shared variants instead.
PAIRED = 1000


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _positions(max_bits: int) -> list[tuple[int, int]]:
    """For each choice of the byte positions that linked fingerprints must
    share: the mask of its bytes, and the mask of all bytes above them."""
    choices = combinations(range(8), 8 - max_bits)
    return [(_signed(sum(255 << 8 * i for i in c)), _signed((1 << 64) - (1 << 8 * (c[-1] + 1)))) for c in choices]


def _shared_bytes(differing: Column) -> Column:
    """Positions whose bytes agree, given the bits that differ."""
    agree = [F.when(differing.bitwiseAND(F.lit(_signed(255 << 8 * i))) == 0, 1).otherwise(0) for i in range(8)]
    return sum(agree[1:], agree[0])


def _paired(members: DataFrame, max_bits: int) -> DataFrame:
    """Links among fingerprints listed under one key. A pair shares several
    keys; it is taken at the one that has its lowest shared positions."""
    a, b = members.alias("a"), members.alias("b")
    differing = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    found = (
        (F.col("a.bytes") == F.col("b.bytes"))
        & (F.col("a.key") == F.col("b.key"))
        & (F.col("a.fingerprint") < F.col("b.fingerprint"))
        & (_shared_bytes(differing.bitwiseOR(F.col("a.above"))) == 8 - max_bits)
        & (F.bit_count(differing) <= max_bits)
    )
    return a.join(b.hint("merge"), found).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))


def _through_variants(members: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect the same fingerprints as all pairs would, in time
    linear in the group.

    Two fingerprints differ in at most ``max_bits`` bits exactly if changing
    at most half as many bits in each can make them equal. Each fingerprint is
    linked to the least one that shares such a variant. Odd distances need one
    change more on one side, so the link itself is checked.
    """
    free = F.filter(F.array(*[F.lit(_signed(1 << i)) for i in range(64)]), lambda bit: bit.bitwiseAND(F.col("bytes")) == 0)
    changes = F.array(F.lit(0).cast("bigint"))
    for _ in range((max_bits + 1) // 2):
        more = F.transform(changes, lambda c: F.transform("__free", lambda bit: c.bitwiseOR(bit)))
        changes = F.array_distinct(F.concat(changes, F.flatten(more)))
    variants = members.withColumn("__free", free).select(
        "bytes", "fingerprint", F.explode(changes).alias("change")
    ).select("bytes", "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("change")).alias("variant"))
    least = variants.groupBy("bytes", "variant").agg(F.min("fingerprint").alias("least"))
    links = variants.join(least.hint("merge"), ["bytes", "variant"]).where("fingerprint <> least")
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("least"))) <= max_bits
    return links.where(near).select(F.col("least").alias("a"), F.col("fingerprint").alias("b")).distinct()


def link_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) between distinct ``fingerprint`` values that
    connect all those at most ``max_bits`` (an even number up to 6) apart."""
    if max_bits not in (0, 2, 4, 6):
        raise ValueError("max_bits must be 0, 2, 4 or 6")
    places = F.explode(
        F.array(*[F.struct(F.lit(m).alias("bytes"), F.lit(above).alias("above")) for m, above in _positions(max_bits)])
    )
    # A fingerprint becomes many rows, so they are spread out before.
    spread = fingerprints.select("fingerprint").repartition(int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    index = spread.select("fingerprint", places.alias("place")).select(
        "place.*", F.col("place.bytes").bitwiseAND(F.col("fingerprint")).alias("key"), "fingerprint"
    )
    keys = index.groupBy("bytes", "key").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(index.join(keys.hint("merge"), ["bytes", "key"]), "simhash-index")
    links = _paired(members.where(F.col("n") <= PAIRED), max_bits)
    if members.where(F.col("n") > PAIRED).isEmpty():
        return links
    return links.unionAll(_through_variants(members.where(F.col("n") > PAIRED), max_bits))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id that
    can be reached over links, for every row of ``docs``.

    Texts without words have fingerprint 0 and are linked like any others.
    Repeated rows stay. A row without id has the component of its fingerprint,
    which is NULL if no document of the component has an id.
    """
    marks = stored(with_fingerprints(docs.select("doc_id", "text"), shingle_words).drop("text"), "fingerprints")
    nodes = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = stored(components(link_fingerprints(nodes, max_bits)), "components")
    rooted = nodes.join(roots.hint("merge"), nodes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    found = rooted.join(named.hint("merge"), "root").select("fingerprint", "component_id")
    return marks.join(found.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each component the
    document with the smallest id stays, with all its columns.

    Of rows that repeat such an id one stays, the least by all columns. Rows
    without id stay, as no decision can name them.
    """
    marks = stored(near_duplicates(docs, shingle_words, max_bits), "near-duplicates")
    dropped = marks.where("doc_id <> component_id").select("doc_id").distinct()
    # Whole texts move only once, and no list of ids is gathered on the driver.
    kept = docs.join(dropped.hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)
    repeated = marks.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    repeated = repeated.hint("shuffle_hash")
    once = kept.join(repeated, "doc_id").groupBy("doc_id").agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*")
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionAll(once)


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and component of every document."""
    return near_duplicates(read(spark, folder, "documents")).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
