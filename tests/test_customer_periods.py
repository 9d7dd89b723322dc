"""Estimates for ranges of months stay close to exact counts."""

from pyspark.sql import functions as F

from tiermart.plans.customer_periods import customers_by_period_job
from tiermart.plans.sales_model import load_sales_model


def test_every_range_is_close_to_the_exact_count(spark, sf001):
    months = {}
    rows = load_sales_model(spark, sf001).base_rows(["order_month"]).groupBy("order_month").agg(
        F.count("o_orderkey"), F.collect_set("o_custkey"))
    for month, orders, customers in rows.collect():
        months[month] = orders, set(customers)
    got = {(r[0], r[1]): (r[2], r[3]) for r in customers_by_period_job(spark, sf001).collect()}
    assert set(got) == {(a, b) for a in months for b in months if a <= b}
    errors = []
    for (first, last), (orders, estimate) in got.items():
        inside = [v for m, v in months.items() if first <= m <= last]
        assert orders == sum(n for n, _ in inside)
        exact = len(set().union(*[c for _, c in inside]))
        errors.append(abs(estimate - exact) / max(exact, 1))
    assert max(errors) <= 0.1 and sorted(errors)[int(len(errors) * 0.95)] <= 0.05
