"""Small column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters between words: the space and U+0009 to U+000D.
GAP = r"[\x20\x09-\x0D]+"
#: A character of a word.
WORD_CHAR = r"[^\x20\x09-\x0D]"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The table stored as ``<folder>/<table>.parquet``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text, with NULL read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text in order, split at white space only."""
    return F.array_remove(F.split(text, GAP), "")


def labelled_ids(labels: DataFrame, label: str, value: int, rows: int) -> DataFrame:
    """At most ``rows`` distinct ids whose ``label`` has ``value``, picked by
    the hash of the id: small enough to broadcast whatever the table's size."""
    ids = labels.where(F.col(label) == value).where(F.col("doc_id").isNotNull()).select("doc_id").distinct()
    return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)


def with_own_columns(docs: DataFrame, work: Callable[[DataFrame], DataFrame], made: list[str]) -> DataFrame:
    """The rows that ``work`` returns for ``docs``, with the columns of ``docs`` and
    any new ones but those that it ``made``. Columns of ``docs`` with such a name are
    set aside meanwhile, so they keep their values."""
    aside = {c: f"__own_{i}" for i, c in enumerate(docs.columns) if c.lower() in made}
    result = work(docs.withColumnsRenamed(aside)).drop(*made).withColumnsRenamed({v: k for k, v in aside.items()})
    return result.select(*docs.columns, *[c for c in result.columns if c not in docs.columns])
