"""The metric layer: filter, grains, filtered and trailing measures, terms."""

import datetime as dt
from decimal import Decimal

import pytest

from tiermart.plans import sales_model as sm
from tiermart.plans.metrics import UnknownField

ORDERS = ("o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DECIMAL(18,2), "
          "o_orderdate DATE, o_orderpriority STRING")
CUSTOMERS = "c_custkey BIGINT, c_name STRING, c_mktsegment STRING, c_nationkey INT"
NATIONS = "n_nationkey INT, n_name STRING"


def model(spark, orders, customers=(), nations=((1, "ALVERIA"),)):
    return sm.sales_model(
        spark.createDataFrame(list(orders), ORDERS),
        spark.createDataFrame(list(customers), CUSTOMERS),
        spark.createDataFrame(list(nations), NATIONS),
    )


def d(day: int, month: int = 1) -> dt.date:
    return dt.date(1995, month, day)


def test_model_filter_drops_orders_before_1995(spark):
    m = model(spark, [(1, 1, "O", Decimal("10.00"), dt.date(1994, 12, 31), "1-URGENT"),
                      (2, 1, "O", Decimal("20.00"), d(1), "1-URGENT")])
    row = sm.kpis(m).first()
    assert (row["order_count"], row["total_revenue"]) == (1, Decimal("20.00"))


def test_filtered_measure_is_null_when_nothing_matches(spark):
    m = model(spark, [(1, 1, "F", Decimal("10.00"), d(1), "1-URGENT"), (2, 2, "O", Decimal("5.00"), d(1), "2-HIGH")],
              [(1, "A", "BUILDING", 1), (2, "B", "MACHINERY", 1)])
    rows = {r["market_segment"]: r for r in sm.open_fulfilled_by_segment(m).collect()}
    assert rows["BUILDING"]["open_order_revenue"] is None
    assert rows["BUILDING"]["fulfilled_order_revenue"] == Decimal("10.00")
    assert rows["MACHINERY"]["fulfilled_order_revenue"] is None


def test_trailing_window_excludes_the_day_itself(spark):
    # different customers on days 1, 8 and 9
    m = model(spark, [(1, 1, "O", Decimal("1"), d(1), "1"), (2, 2, "O", Decimal("1"), d(8), "1"),
                      (3, 3, "O", Decimal("1"), d(9), "1")])
    got = [(r["order_date"], r["t7d_customers"]) for r in sm.trailing_customers_by_day(m).collect()]
    assert got == [(d(1), 0), (d(8), 1), (d(9), 1)]


def test_trailing_by_month_reaches_into_the_previous_month(spark):
    m = model(spark, [(1, 1, "O", Decimal("1"), d(28), "1"), (2, 2, "O", Decimal("1"), d(30), "1"),
                      (3, 3, "O", Decimal("1"), d(2, 2), "1")])
    got = {r["order_month"]: (r["last_order_date"], r["t7d_customers"]) for r in
           sm.trailing_customers_by_month(m).collect()}
    assert got[d(1, 2)] == (d(2, 2), 2)
    assert got[d(1, 1)] == (d(30), 1)


def test_ratios_are_ratios_of_totals_and_null_on_zero(spark):
    m = model(spark, [(1, None, "O", Decimal("10.00"), d(1), "1"), (2, None, "O", Decimal("30.00"), d(1), "1")])
    row = sm.revenue_per_customer_by_nation(m).first()
    assert row["unique_customers"] == 0 and row["revenue_per_customer"] is None
    assert sm.kpis(m).first()["avg_order_value"] == 20.0


def test_terms_resolve_case_insensitively_and_reject_unknown_or_ambiguous(spark):
    m = model(spark, [(1, 1, "O", Decimal("1"), d(1), "1")])
    assert m.resolve("  INDUSTRY ") == "market_segment"
    assert m.resolve("aov") == "avg_order_value"
    with pytest.raises(UnknownField, match="nosuch"):
        m.resolve("nosuch")
    m.measures = (*m.measures, m.measures[1].__class__("dupe", "sum", "o_totalprice", synonyms=("revenue",)))
    with pytest.raises(UnknownField, match="ambiguous"):
        m.resolve("revenue")


def test_additive_measures_sum_across_grains(spark, sf001):
    m = sm.load_sales_model(spark, sf001)
    by_month = {r["order_month"]: r["total_revenue"] for r in sm.revenue_by_month(m).collect()}
    fine = m.query(["total_revenue"], ["order_month", "market_segment"]).collect()
    summed = {}
    for r in fine:
        summed[r["order_month"]] = summed.get(r["order_month"], Decimal(0)) + (r["total_revenue"] or 0)
    assert summed == by_month


def test_approximate_customers_within_bounds(spark, sf001):
    m = sm.load_sales_model(spark, sf001)
    exact = {r["order_month"]: r["unique_customers"] for r in m.query(["unique_customers"], ["order_month"]).collect()}
    approx = sm.approx_customers_by_month(m).collect()
    errors = [abs(r["approx_unique_customers"] - exact[r["order_month"]]) / max(exact[r["order_month"]], 1)
              for r in approx]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    nations = {r["customer_nation"]: r for r in sm.approx_customers_by_nation(m).collect()}
    exact_n = {r["customer_nation"]: r["unique_customers"] for r in sm.revenue_by_nation(m).collect()}
    for k, r in nations.items():
        assert abs(r["approx_unique_customers"] - exact_n[k]) <= 0.10 * max(exact_n[k], 1)


def test_formatted_measures_round_trip(spark, sf001):
    m = sm.load_sales_model(spark, sf001)
    raw = {r["market_segment"]: r for r in m.query(["order_count", "total_revenue"], ["market_segment"]).collect()}
    for r in sm.formatted_segment_kpis(m).collect():
        count = raw[r["market_segment"]]["order_count"]
        text = r["order_count_text"]
        if text.endswith("K"):
            assert abs(float(text[:-1]) * 1000 - count) <= 500
        else:
            assert int(text.replace(",", "")) == count
        rev = float(raw[r["market_segment"]]["total_revenue"])
        t = r["total_revenue_text"]
        scale = {"K": 1e3, "M": 1e6, "B": 1e9, "T": 1e12}.get(t[-1], 1)
        value = float(t[1:-1] if t[-1] in "KMBT" else t[1:]) * scale
        assert abs(value - rev) <= 0.005 * scale


def test_materialized_model_answers_like_the_live_one(spark, sf001, scratch):
    live = sm.load_sales_model(spark, sf001)
    shared = live.materialize(scratch + "/model")
    for build in sm.DASHBOARD.values():
        a = sorted(tuple(str(v) for v in r) for r in build(live).collect())
        b = sorted(tuple(str(v) for v in r) for r in build(shared).collect())
        assert a == b, build.__name__
    assert sorted(tuple(r) for r in sm.trailing_customers_by_month(shared).collect()) == sorted(
        tuple(r) for r in sm.trailing_customers_by_month(live).collect())
