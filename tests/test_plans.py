"""Plans stay JVM-side, plan only needed joins, broadcast only small lists,
and pre-aggregate the latest-row reduction before the shuffle."""

from tiermart.operators.latest import latest_per_key
from tiermart.plans import sales_model as sm
from tiermart.plans import star_schema as ss
from tiermart.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_or_cartesian_nodes(spark, sf001):
    for job in (sm.kpis_job, sm.top_customers_job, sm.trailing_customers_by_month_job, ss.profit_job):
        p = plan(job(spark, sf001))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in p, (job.__name__, bad)


def test_unneeded_joins_are_not_planned(spark, sf001):
    p = plan(sm.kpis_job(spark, sf001))
    assert "Join" not in p
    seg = plan(sm.revenue_by_segment_job(spark, sf001))
    assert "n_nationkey" not in seg


def test_nation_list_is_broadcast(spark, sf001):
    p = plan(sm.revenue_by_nation_job(spark, sf001))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p


def test_latest_row_is_pre_aggregated_before_the_shuffle(spark, sf001):
    p = plan(latest_per_key(read_table(spark, sf001, "order_feed"), ["o_orderkey"]))
    assert "partial_max" in p


def test_filters_reach_the_scan(spark, sf001):
    df = read_table(spark, sf001, "order_feed").where("o_orderdate >= DATE'1995-01-01'").select("o_orderkey")
    p = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(o_orderdate), GreaterThanOrEqual(o_orderdate" in p


def test_columns_behind_the_last_used_one_are_not_read(spark, sf001):
    p = sm.revenue_by_segment_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "o_orderpriority" in p
    assert "o_comment" not in p and "o_clerk" not in p and "c_comment" not in p
