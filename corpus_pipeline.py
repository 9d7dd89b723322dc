"""Cleans the documents of a folder for training, stage by stage.

Each stage reads what the one before it wrote. All but the last return the
columns of ``documents``; the last adds the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiermart.llm import contamination, pieces, pseudonyms, quality_rules, simhash
from tiermart.llm.texts import read, with_own_columns
from tiermart.session import stored


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs, read(spark, folder, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one(docs, simhash.SHINGLE_WORDS, simhash.MAX_BITS)


def unleaked_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return contamination.without_items(docs, read(spark, folder, "benchmark"))


def private_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced; see ``pseudonyms.secret_key``."""
    key = pseudonyms.secret_key(spark)
    return with_own_columns(docs, lambda rows: pseudonyms.pseudonymise(rows, key), ["n_replaced"])


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with token ids and the place of each token."""
    return with_own_columns(docs, lambda rows: pieces.encode_documents(rows, pieces.model_file()), ["decoded"])


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", unleaked_documents),
    ("personal data", private_documents),
    ("token encoding", encoded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read again."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
