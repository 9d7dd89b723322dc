"""Data-quality rules: warn, drop or fail, with pass and fail counts.

A rule is a name, a SQL predicate and an action. A row passes only when the
predicate is TRUE; FALSE and NULL are both violations. Counting happens on
every incoming row before any row is dropped or the update is failed, so the
counts describe the input, and ``passed + failed`` equals its row count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WARN, DROP, FAIL = "warn", "drop", "fail"

METRICS_COLUMNS = ("dataset", "rule", "action", "passed", "failed")


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str
    action: str = WARN

    def __post_init__(self) -> None:
        if self.action not in (WARN, DROP, FAIL):
            raise ValueError(f"rule {self.name}: unknown action {self.action!r}")

    def passes(self) -> Column:
        """TRUE when the row passes; NULL predicates count as violations."""
        return F.coalesce(F.expr(self.predicate), F.lit(False))


class RuleViolation(RuntimeError):
    """A fail rule saw at least one violating row; the update is aborted."""

    def __init__(self, dataset: str, rule: str, failed: int):
        super().__init__(
            f"expectation {rule} failed on {dataset}: {failed} violating row(s); "
            "update aborted"
        )
        self.dataset = dataset
        self.rule = rule
        self.failed = failed


def rule_metrics(df: DataFrame, dataset: str, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: ``dataset, rule, action, passed, failed``.

    All rules are counted in a single aggregate pass over ``df``.
    """
    aggs = []
    for i, rule in enumerate(rules):
        ok = rule.passes()
        aggs.append(F.count_if(ok).alias(f"p{i}"))
        aggs.append(F.count_if(~ok).alias(f"f{i}"))
    counts = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(dataset).alias("dataset"),
                F.lit(rule.name).alias("rule"),
                F.lit(rule.action).alias("action"),
                F.col(f"p{i}").cast("bigint").alias("passed"),
                F.col(f"f{i}").cast("bigint").alias("failed"),
            )
            for i, rule in enumerate(rules)
        ]
    )
    return counts.select(F.inline(rows))


def expect_warn(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Keep every row; violations are only counted (see ``rule_metrics``)."""
    return df


def expect_or_drop(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Remove rows that break any drop rule."""
    drops = [r.passes() for r in rules if r.action == DROP]
    if not drops:
        return df
    return df.where(reduce(lambda a, b: a & b, drops))


def expect_or_fail(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Lazily abort the query on the first row that breaks a fail rule.

    The check sits in a filter, so it runs wherever the rows are scanned; a
    later projection cannot prune it away.
    """
    fails = [r for r in rules if r.action == FAIL]
    if not fails:
        return df
    guard = reduce(
        lambda a, b: a & b,
        [
            F.assert_true(r.passes(), f"expectation {r.name} failed").isNull()
            for r in fails
        ],
    )
    return df.where(guard)


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Warn, drop and fail rules applied in that order to a batch DataFrame."""
    return expect_or_fail(expect_or_drop(expect_warn(df, rules), rules), rules)


def raise_on_failures(dataset: str, metrics_rows) -> None:
    """Raise RuleViolation for the first fail rule with a violating row."""
    for row in metrics_rows:
        if row["action"] == FAIL and row["failed"] > 0:
            raise RuleViolation(dataset, row["rule"], int(row["failed"]))
