"""How filters interact: what each removes in every order of applying them.

Each document gets a mask with one bit per filter that it fails. The counts of the
masks answer everything: what a filter removes after others is the number of masks
with its bit and none of theirs, so no order is ever run on the documents.

One filter removes copies of texts, which takes a comparison of all texts. A
counting Bloom filter goes first: each text adds to a few of many counters, and a
text with a counter that nothing else touched is unique. Only the others are
grouped by their whole text.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiermart.llm.texts import read, whole_text, words_of
from tiermart.session import stored

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
#: Counters for each text, and their number at most: 2**31 take 256 MB, as a task
#: only needs to know which counters were touched twice. With more than about a
#: billion texts more of them are compared in full, with the same results.
COUNTERS, MAX_COUNTERS = 8, 1 << 31
#: Counters that each text adds to.
PROBES = 3


def text_failures() -> Column:
    """The mask of the filters that look at one text: too short (A), few distinct
    words (B), many capitals (C), symbols (D)."""
    text, words = whole_text(), words_of(whole_text())
    tests = [
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * (F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))) > 2 * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]
    return sum((F.when(test, 1 << i).otherwise(0) for i, test in enumerate(tests)), F.lit(0))


def _counter(key: str, probe: int, counters: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(probe)), F.lit(counters))


def shared_counters(keys: DataFrame, counters: int) -> np.ndarray:
    """One bit per counter: whether two or more rows of ``keys`` (``key``) add to
    it. Every task counts its own rows; the counts are then added up."""
    probes = F.array(*[_counter("key", i, counters) for i in range(PROBES)])
    touched = keys.select(F.explode(probes).alias("at")).groupBy("at").count().where("count > 1")
    bitmap = F.bitmap_construct_agg(F.bitmap_bit_position(F.col("at") + 1)).alias("bits")
    parts = touched.groupBy(F.bitmap_bucket_number(F.col("at") + 1).alias("part")).agg(bitmap).toArrow().to_pydict()
    shared = np.zeros((-(-counters // 32_768), 4096), np.uint8)
    for part, bits in zip(parts["part"], parts["bits"]):
        shared[part - 1] = np.frombuffer(bits, np.uint8)
    return shared.ravel()


def first_copies(docs: DataFrame, keys: DataFrame) -> tuple[DataFrame, Column]:
    """The least ``doc_id`` of each text that may repeat, with the text's ``key``,
    and a column that tells from a ``key`` whether its text may.

    ``keys`` has a ``key`` for every row of ``docs``, the hash of its text.
    """
    counters = 8
    while counters < min(MAX_COUNTERS, COUNTERS * keys.count()):
        counters *= 2
    shared = keys.sparkSession.sparkContext.broadcast(shared_counters(keys, counters))

    @F.pandas_udf("boolean")
    def all_shared(*probes: pd.Series) -> pd.Series:
        found = True
        for at in probes:
            at = at.to_numpy()
            found = found & (shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1)
        return pd.Series(found)

    may_repeat = all_shared(*[_counter("key", i, counters) for i in range(PROBES)])
    texts = docs.select("doc_id", whole_text().alias("text")).withColumn("key", F.xxhash64("text")).where(may_repeat)
    return texts.groupBy("text").agg(F.min("doc_id").alias("doc_id"), F.first("key").alias("key")).drop("text"), may_repeat


def failure_masks(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``mask`` for every row of ``docs``.

    A NULL text is an empty one. A text is a copy (E) if a document with a smaller
    id has the same, whatever else that one fails; rows that repeat one id are not
    copies of each other, and rows without id are never copies.
    """
    masks = stored(
        docs.select("doc_id", "source", F.xxhash64(whole_text()).alias("key"), text_failures().alias("own")), "masks"
    )
    firsts, may_repeat = first_copies(docs, masks)
    firsts = stored(firsts.where("doc_id IS NOT NULL").distinct(), "first-copies").withColumn("first", F.lit(True))
    copy = may_repeat & F.col("doc_id").isNotNull() & F.col("first").isNull()
    return masks.join(firsts, ["doc_id", "key"], "left").select(
        "doc_id", "source", (F.col("own") + F.when(copy, COPY).otherwise(0)).alias("mask")
    )


def _steps() -> Column:
    """Each step of each order: the filter's bit and those applied before it."""
    rows = []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            rows.append(f"('{''.join(order)}', {step}, {before}, {bit})")
            before |= bit
    kind = "array<struct<filter_order:string,step:int,before:int,bit:int>>"
    return F.expr(f"array({','.join(rows)})").cast(kind)


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For each ``part`` (source, NULL as empty), ``filter_order`` and ``step``, the
    documents that are ``kept`` after the step, ``removed`` by it, ``redundant``
    (fail its filter but were removed before), ``unique_fails`` (fail its filter
    alone), ``good_lost`` and ``toxic_lost`` (removed, with that label), and
    ``shapley``, what its filter removes in all orders together.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; of repeated ids the
    highest label counts. Repeated documents are counted as often as they occur.
    """
    marked = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    counts = (
        failure_masks(docs)
        .join(marked, "doc_id", "left")
        .groupBy(F.coalesce("source", F.lit("")).alias("part"), "mask")
        .agg(F.count("*").alias("documents"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    )
    masks = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "documents", "good", "toxic")).alias("masks"))

    def passing(name: str) -> Column:
        """For each set of filters, the documents that fail none of them."""
        return F.transform(
            F.sequence(F.lit(0), F.lit(2 ** len(FILTERS) - 1)),
            lambda chosen: F.aggregate(
                "masks",
                F.lit(0).cast("long"),
                lambda total, m: total + F.when(m["mask"].bitwiseAND(chosen) == 0, m[name]).otherwise(0),
            ),
        )

    kinds = ("documents", "good", "toxic")
    steps = masks.select("part", *[passing(k).alias(k) for k in kinds], F.explode(_steps()).alias("s")).select("*", "s.*")
    before, bit, every = F.col("before"), F.col("bit"), 2 ** len(FILTERS) - 1

    def lost(name: str, earlier: Column) -> Column:
        return F.get(name, earlier) - F.get(name, earlier + bit)

    removed = lost("documents", before)
    return steps.select(
        "part",
        "filter_order",
        "step",
        F.get("documents", before + bit).alias("kept"),
        removed.alias("removed"),
        (lost("documents", F.lit(0)) - removed).alias("redundant"),
        lost("documents", every - bit).alias("unique_fails"),
        lost("good", before).alias("good_lost"),
        lost("toxic", before).alias("toxic_lost"),
        F.sum(removed).over(Window.partitionBy("part", "bit")).alias("shapley"),
    )


def documents_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How the filters interact on all documents of each source."""
    return audit(read(spark, folder, "documents").select("doc_id", "source", "text"), read(spark, folder, "labels"))
