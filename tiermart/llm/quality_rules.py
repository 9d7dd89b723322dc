"""Quality rules: plain counts that reject broken texts, and a hashed n-gram
log-likelihood ratio that rejects texts unlike a trusted set.

The ratio compares two multinomials over hashed words and word pairs: one of
the trusted documents, one of the whole corpus. A document's score is the mean
log ratio of its n-grams, so length does not matter. Every document with the
same text gets the same verdict: nothing is drawn at random.

Everything runs as Spark expressions on the row that holds the text, so no
text is ever shuffled; only n-gram counts are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermart.llm.texts import WORD_CHAR, labelled_ids, read, whole_text, with_own_columns, words_of

#: Hash buckets of the two multinomials: enough that broken words of a small
#: language don't share theirs with common words of the others.
BUCKETS = 65_536
#: Trusted documents that the target multinomial is fitted on, at most.
TRUSTED_ROWS = 20_000
#: Weight of the corpus as prior of the target, in n-grams.
PRIOR = 200.0
#: Documents whose mean log ratio is lower are rejected.
MIN_RATIO = -0.15
#: Words of a window that counts as repeated.
WINDOW = 5
#: The columns that a verdict adds.
RESULTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ratio", "base_failed", "kept"]


def _gram_buckets(hashes: str) -> Column:
    """Bucket of every word and of every pair of neighbours."""
    words = F.transform(hashes, lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int"))
    pairs = F.zip_with(
        F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - 1, F.lit(0))),
        F.slice(hashes, F.lit(2), F.size(hashes)),
        lambda a, b: F.pmod(F.xxhash64(a, b), F.lit(BUCKETS)).cast("int"),
    )
    return F.concat(words, pairs)


def _hashed(docs: DataFrame) -> DataFrame:
    return docs.withColumn("__hashes", F.transform(words_of(whole_text()), lambda w: F.xxhash64(w)))


def fit_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Log ratio of target to corpus for each bucket.

    ``trusted`` holds the ``doc_id`` of trusted documents and is broadcast:
    pass a bounded set. Without trusted documents every ratio is 0. The result
    has ``BUCKETS`` numbers however large the corpus is.
    """
    ids = trusted.select(F.col("doc_id").alias("__id")).distinct()
    grams = (
        _hashed(docs.select("doc_id", "text"))
        .join(F.broadcast(ids), F.col("doc_id") == F.col("__id"), "left")
        .select(F.col("__id").isNotNull().alias("good"), F.explode(_gram_buckets("__hashes")).alias("bucket"))
    )
    counts = grams.groupBy("bucket").agg(F.count("*").alias("all"), F.count_if("good").alias("good")).collect()
    total, target = sum(r["all"] for r in counts), sum(r["good"] for r in counts)
    ratios = [0.0] * BUCKETS
    for r in counts if target else []:
        share = r["all"] / total
        ratios[r["bucket"]] = math.log((r["good"] + PRIOR * share) / (target + PRIOR) / share)
    return ratios


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words covered by windows that occur twice or
    more. Texts without a repeated window skip the sort."""
    starts = F.size("__hashes") - WINDOW
    windows = F.when(
        starts >= 0,
        F.transform(F.sequence(F.lit(0), starts), lambda i: F.xxhash64(F.slice("__hashes", i + 1, F.lit(WINDOW)))),
    ).otherwise(F.array().cast("array<bigint>"))
    ranked = F.when(
        F.size(F.array_distinct("__windows")) < F.size("__windows"),
        F.sort_array(F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    ).otherwise(F.array().cast("array<struct<h:bigint,i:int>>"))

    def seen_again(x: Column, i: Column) -> Column:
        before, after = F.get("__ranked", i - 1)["h"], F.get("__ranked", i + 1)["h"]
        return before.eqNullSafe(x["h"]) | after.eqNullSafe(x["h"])

    places = F.sort_array(F.transform(F.filter("__ranked", seen_again), lambda x: x["i"]))
    covered = F.aggregate(
        places,
        F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("end")),
        lambda acc, i: F.struct(
            (acc["n"] + i + WINDOW - F.greatest(acc["end"], i)).alias("n"), (i + WINDOW).alias("end")
        ),
        lambda acc: acc["n"],
    )
    return (
        docs.withColumn("__windows", windows)
        .withColumn("__ranked", ranked)
        .withColumn("n_repeat_words", covered)
        .drop("__windows", "__ranked")
    )


def apply_rules(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """``docs`` with the counts, ``ratio`` and the verdict ``kept``.

    A NULL or empty text has no words, so it fails the base rules and gets
    ratio 0. Repeated rows are judged alike and all stay. A column of ``docs``
    named like a result is replaced.
    """
    text = whole_text()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHAR))
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")
    grams = _gram_buckets("__hashes")
    counted = (
        _repeated_words(_hashed(docs))
        .withColumn("__lines", lines)
        .withColumn("__grams", grams)
        .withColumns(
            {
                "n_words": F.size("__hashes").cast("bigint"),
                "word_chars": F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("bigint"),
                "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("bigint"),
                "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("bigint"),
                "ratio": F.aggregate("__grams", F.lit(0.0), lambda acc, g: acc + F.get(table, g))
                / F.greatest(F.size("__grams"), F.lit(1)),
            }
        )
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        counted.drop("__hashes", "__lines", "__grams")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= MIN_RATIO))
    )


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on ``docs`` with the documents labelled good as trusted set, then
    judge every document."""
    trusted = labelled_ids(labels, "quality", 1, TRUSTED_ROWS)
    return apply_rules(docs, fit_ratios(docs, trusted))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with their columns.

    The filter also names the partition. Without that, Spark would move it
    below the counts and write each count out again wherever it is used.
    """

    def keep(rows: DataFrame) -> DataFrame:
        judged = judge(rows, labels).withColumn("__partition", F.spark_partition_id())
        return judged.where(F.col("kept") & (F.col("__partition") >= 0)).drop("__partition")

    return with_own_columns(docs, keep, RESULTS)


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return judge(docs, read(spark, folder, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio"
    )
