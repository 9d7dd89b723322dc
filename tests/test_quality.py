"""Warn, drop and fail rules, and their counts."""

import pytest
from pyspark.errors import PySparkException

from tiermart.operators.quality import (
    DROP, FAIL, WARN, Rule, RuleViolation, apply_rules, expect_or_drop, raise_on_failures, rule_metrics,
)
from tiermart.plans.order_system import RULES


def test_null_predicate_is_a_violation_and_warn_keeps_rows(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (None,)], "c_acctbal DOUBLE")
    rules = [Rule("non_negative_balance", "c_acctbal >= 0", WARN)]
    m = rule_metrics(df, "customer_feed", rules).collect()[0]
    assert (m["passed"], m["failed"]) == (1, 2)
    assert apply_rules(df, rules).count() == 3


def test_row_breaking_two_drop_rules_is_dropped_once_and_counted_twice(spark):
    df = spark.createDataFrame([("X", "9-NONE"), ("O", "1-URGENT")], "o_orderstatus STRING, o_orderpriority STRING")
    rules = RULES["order_feed"]
    counts = {r["rule"]: r["failed"] for r in rule_metrics(df, "order_feed", rules).collect()}
    assert counts == {"valid_orderstatus": 1, "valid_priority": 1}
    assert expect_or_drop(df, rules).count() == 1


def test_status_compares_exactly(spark):
    df = spark.createDataFrame([("o",), (" O",), ("O",), ("",)], "o_orderstatus STRING")
    rules = [Rule("valid_orderstatus", "o_orderstatus IN ('F', 'P', 'O')", DROP)]
    assert [r["o_orderstatus"] for r in expect_or_drop(df, rules).collect()] == ["O"]


def test_fail_rule_aborts_lazily_naming_the_rule(spark):
    df = spark.createDataFrame([(0,), (5,)], "p_size INT")
    with pytest.raises(PySparkException, match="positive_size"):
        apply_rules(df, [Rule("positive_size", "p_size > 0", FAIL)]).select("p_size").collect()


def test_counts_raise_for_a_failing_fail_rule(spark):
    df = spark.createDataFrame([("",), ("NATION",)], "n_name STRING")
    rows = rule_metrics(df, "nation_ref", RULES["nation_ref"]).collect()
    with pytest.raises(RuleViolation, match="valid_nation_name"):
        raise_on_failures("nation_ref", rows)


def test_sixteen_rules_over_eight_tables():
    assert sum(len(r) for r in RULES.values()) == 16
    assert len(RULES) == 8
