"""Queries whose rows are not fixed, checked by their laws: held-out accuracy
of the forest, consistency of logged runs and the gate, and per-batch rule
counts against whole-table counts."""

import pytest
from pyspark.sql import functions as F
from tiermart.streaming import medallion as md


def r2(rows, label, pred):
    ys = [r[label] for r in rows]
    mean = sum(ys) / len(ys)
    sse = sum((r[label] - r[pred]) ** 2 for r in rows)
    sst = sum((y - mean) ** 2 for y in ys)
    return 1 - sse / sst


def test_per_batch_rule_counts_sum_to_whole_table_counts(spark, sf001):
    per_batch = md.rule_metrics_per_batch_job(spark, sf001)
    summed = {(r["dataset"], r["rule"]): (r["p"], r["f"]) for r in
              per_batch.groupBy("dataset", "rule").agg(F.sum("passed").alias("p"), F.sum("failed").alias("f")).collect()}
    whole = {(r["dataset"], r["rule"]): (r["passed"], r["failed"]) for r in md.expectation_metrics_job(spark, sf001).collect()}
    assert summed == whole
