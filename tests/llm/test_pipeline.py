"""The document pipeline as a whole, with columns that its steps use themselves."""

from pyspark.sql import functions as F

import corpus_pipeline
from tiermart.llm import quality_model, toxicity

OWN = ["'mine' AS label", "7 AS Ratio", "2 * doc_id AS n_words", "CAST(NULL AS STRING) AS n_replaced", "array(1) AS decoded"]


def test_documents_keep_their_own_columns(spark, data_root, scratch):
    for name in ("documents", "labels", "benchmark"):
        table = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        if name == "documents":
            odd = table.limit(1).select(F.lit(None).cast("bigint").alias("doc_id"), F.lit(None).cast("string").alias("text"), "lang", "source", "n_chars")
            table = table.unionAll(table.limit(3)).unionAll(odd).selectExpr("*", *OWN)
        table.write.parquet(f"{scratch}/{name}.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    got = corpus_pipeline.run(spark, scratch)
    assert got.columns == [*docs.columns, "ids", "ends"]
    rows = got.collect()
    assert 50 < len(rows) < docs.count() and len({r.doc_id for r in rows}) == len(rows)
    assert all((r.label, r.Ratio, r.n_words, r.n_replaced, r.decoded) == ("mine", 7, 2 * r.doc_id, None, [1]) for r in rows)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), scratch).count() == 0, name


def test_models_accept_a_column_named_label(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet") for name in ("documents", "labels"))
    docs = docs.withColumn("label", F.lit("mine"))
    assert quality_model.fit_documents(docs, labels).weights.any()
    toxicity.fit(docs, labels)
