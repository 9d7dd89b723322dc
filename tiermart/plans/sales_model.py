"""The sales metric model and the dashboard and business-question queries
over it.

The model reads the current version of every order dated 1995-01-01 or
later, left-joined to its current customer and that customer's nation.
Measures are defined once here and evaluated at whatever grain a query asks
for; each query below is a request to the model plus a sort or a limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermart.plans.metrics import (
    APPROX_COUNT_DISTINCT,
    COUNT_DISTINCT,
    MAX,
    RATIO,
    SUM,
    TRAILING,
    Dimension,
    Format,
    JoinNode,
    Measure,
    MetricModel,
)
from tiermart.plans.order_system import current
from tiermart.session import new_work_dir
from tiermart.sources.lake import Lakehouse
from tiermart.sources.tables import SourceTables

USD2 = Format("currency", 2, True)
COUNT0 = Format("number", 0, True)


def sales_model(orders: DataFrame, customers: DataFrame, nations: DataFrame) -> MetricModel:
    """Order performance: orders from 1995 on, with customer and nation."""
    return MetricModel(
        name="sales",
        source=orders,
        joins=(
            JoinNode("customer", customers, "o_custkey", "c_custkey"),
            JoinNode("nation", nations, "c_nationkey", "n_nationkey", parent="customer"),
        ),
        filter="o_orderdate >= DATE'1995-01-01'",
        dimensions=(
            Dimension("order_date", "CAST(o_orderdate AS DATE)", "Order Date"),
            Dimension("order_month", "TRUNC(order_date, 'MM')", "Order Month", uses=("order_date",)),
            Dimension("order_year", "YEAR(order_date)", "Order Year", uses=("order_date",)),
            Dimension(
                "order_status",
                "CASE o_orderstatus WHEN 'O' THEN 'Open' WHEN 'P' THEN 'Processing' "
                "WHEN 'F' THEN 'Fulfilled' END",
                "Order Status",
                synonyms=("status", "fulfillment status"),
            ),
            Dimension("order_priority", "GET(SPLIT(o_orderpriority, '-'), 0)", "Priority"),
            Dimension("customer_key", "o_custkey", "Customer Key"),
            Dimension("customer_name", "c_name", "Customer Name", joins=("customer",)),
            Dimension("market_segment", "c_mktsegment", "Market Segment",
                      synonyms=("segment", "industry"), joins=("customer",)),
            Dimension("customer_nation", "n_name", "Country",
                      synonyms=("nation", "country"), joins=("nation",)),
        ),
        measures=(
            Measure("order_count", COUNT_DISTINCT, "o_orderkey", display_name="Order Count",
                    format=COUNT0),
            Measure("total_revenue", SUM, "o_totalprice", display_name="Total Revenue",
                    synonyms=("revenue", "sales"), format=USD2),
            Measure("unique_customers", COUNT_DISTINCT, "o_custkey",
                    display_name="Unique Customers", format=COUNT0),
            Measure("avg_order_value", RATIO, inputs=("total_revenue", "order_count"),
                    display_name="Avg Order Value", synonyms=("AOV",), format=USD2),
            Measure("revenue_per_customer", RATIO, inputs=("total_revenue", "unique_customers"),
                    display_name="Revenue per Customer", format=USD2),
            Measure("open_order_revenue", SUM, "o_totalprice", where="o_orderstatus = 'O'",
                    display_name="Open Order Revenue", synonyms=("backlog",), format=USD2),
            Measure("fulfilled_order_revenue", SUM, "o_totalprice", where="o_orderstatus = 'F'",
                    display_name="Fulfilled Revenue", format=USD2),
            Measure("t7d_customers", TRAILING, "o_custkey", order_dimension="order_date",
                    days=7, uses=("order_date",), display_name="7-Day Rolling Customers",
                    format=Format("number", 0, False)),
            Measure("high_priority_revenue", SUM, "o_totalprice",
                    where="GET(SPLIT(o_orderpriority, '-'), 0) IN ('1', '2')",
                    display_name="High Priority Revenue", format=USD2),
            Measure("approx_unique_customers", APPROX_COUNT_DISTINCT, "o_custkey",
                    display_name="Approximate Unique Customers", format=COUNT0),
            Measure("last_order_date", MAX, "order_date", uses=("order_date",),
                    display_name="Last Order Date"),
        ),
        unique_columns=("o_orderkey",),
    )


def load_sales_model(spark: SparkSession, source_dir: str) -> MetricModel:
    """The sales model over the current versions of the source feeds."""
    t = SourceTables(spark, source_dir)
    return sales_model(current(t, "order_feed", ["o_orderpriority"]), current(t, "customer_feed", ["c_mktsegment"]),
                       t.read("nation_ref"))


def _desc_nulls_last(c: str):
    return F.col(c).desc_nulls_last()


def _asc_nulls_last(c: str):
    return F.col(c).asc_nulls_last()


# ------------------------------------------------------------- dashboard
def kpis(model: MetricModel) -> DataFrame:
    """Headline row: order count, revenue, average order value, customers."""
    return model.query(["order_count", "total_revenue", "avg_order_value", "unique_customers"])


def revenue_by_month(model: MetricModel) -> DataFrame:
    """Revenue and order count per order month, months ascending."""
    return model.query(["total_revenue", "order_count"], ["order_month"],
                       order_by=[_asc_nulls_last("order_month")])


def revenue_by_segment(model: MetricModel) -> DataFrame:
    """Revenue and order count per market segment, revenue descending."""
    return model.query(["total_revenue", "order_count"], ["market_segment"],
                       order_by=[_desc_nulls_last("total_revenue"), _asc_nulls_last("market_segment")])


def revenue_by_status(model: MetricModel) -> DataFrame:
    """Revenue and order count per decoded order status, revenue descending."""
    return model.query(["total_revenue", "order_count"], ["order_status"],
                       order_by=[_desc_nulls_last("total_revenue"), _asc_nulls_last("order_status")])


TOP_GROUP = ["customer_name", "market_segment", "customer_nation"]


def top_customers(model: MetricModel, k: int = 20) -> DataFrame:
    """Top ``k`` (name, segment, nation) groups by revenue."""
    return model.query(
        ["total_revenue", "order_count", "avg_order_value"],
        TOP_GROUP,
        order_by=[_desc_nulls_last("total_revenue")] + [_asc_nulls_last(c) for c in TOP_GROUP],
        limit=k,
    )


def revenue_by_nation(model: MetricModel) -> DataFrame:
    """Revenue, order count and unique customers per customer nation."""
    return model.query(["total_revenue", "order_count", "unique_customers"], ["customer_nation"],
                       order_by=[_desc_nulls_last("total_revenue"), _asc_nulls_last("customer_nation")])


def orders_by_priority(model: MetricModel) -> DataFrame:
    """Order count and revenue per priority digit, revenue descending."""
    return model.query(["order_count", "total_revenue"], ["order_priority"],
                       order_by=[_desc_nulls_last("total_revenue"), _asc_nulls_last("order_priority")])


def top_customer_segments(model: MetricModel, k: int = 20) -> DataFrame:
    """Revenue per segment within the top ``k`` customer groups."""
    return (
        top_customers(model, k)
        .groupBy("market_segment")
        .agg(F.sum("total_revenue").cast("decimal(28,2)").alias("total_revenue"))
        .orderBy(_desc_nulls_last("total_revenue"), _asc_nulls_last("market_segment"))
    )


def open_fulfilled_by_segment(model: MetricModel) -> DataFrame:
    """Open-order backlog and fulfilled revenue per segment; NULL where nothing matches."""
    return model.query(
        ["open_order_revenue", "fulfilled_order_revenue", "total_revenue"], ["market_segment"],
        order_by=[_desc_nulls_last("total_revenue"), _asc_nulls_last("market_segment")],
    )


def metrics_by_month_segment(model: MetricModel) -> DataFrame:
    """Every additive and ratio measure per (order month, market segment)."""
    return model.query(
        ["order_count", "total_revenue", "unique_customers", "avg_order_value",
         "revenue_per_customer", "open_order_revenue", "fulfilled_order_revenue"],
        ["order_month", "market_segment"],
        order_by=[_asc_nulls_last("order_month"), _asc_nulls_last("market_segment")],
    )


# ------------------------------------------------------ business questions
def best_segment(model: MetricModel) -> DataFrame:
    """The segment with the most revenue (orders without a segment excluded)."""
    return model.query(["total_revenue"], ["market_segment"], where="market_segment IS NOT NULL",
                       order_by=[_desc_nulls_last("total_revenue"), F.col("market_segment").asc()],
                       limit=1)


def top10_customers(model: MetricModel) -> DataFrame:
    """The ten customer keys with the most revenue; ties to the smaller key."""
    return model.query(["total_revenue"], ["customer_key", "customer_name"],
                       where="customer_key IS NOT NULL",
                       order_by=[_desc_nulls_last("total_revenue"), F.col("customer_key").asc()],
                       limit=10)


def busiest_nation(model: MetricModel) -> DataFrame:
    """The customer nation with the most orders."""
    return model.query(["order_count"], ["customer_nation"], where="customer_nation IS NOT NULL",
                       order_by=[_desc_nulls_last("order_count"), F.col("customer_nation").asc()],
                       limit=1)


def aov_by_segment(model: MetricModel) -> DataFrame:
    """Average order value per segment, as a ratio of the segment's totals."""
    return model.query(["avg_order_value"], ["market_segment"],
                       order_by=[_asc_nulls_last("market_segment")])


def high_priority_share(model: MetricModel) -> DataFrame:
    """Percent of revenue from priority 1 and 2 orders; NULL without revenue."""
    totals = model.query(["high_priority_revenue", "total_revenue"])
    return totals.select(
        (F.try_divide(F.coalesce(F.col("high_priority_revenue"), F.lit(0)).cast("double"),
                      F.col("total_revenue").cast("double")) * F.lit(100.0))
        .alias("high_priority_revenue_pct")
    )


def best_nation_per_customer(model: MetricModel) -> DataFrame:
    """The nation with the highest revenue per unique customer."""
    return model.query(["revenue_per_customer"], ["customer_nation"],
                       where="customer_nation IS NOT NULL AND revenue_per_customer IS NOT NULL",
                       order_by=[_desc_nulls_last("revenue_per_customer"), F.col("customer_nation").asc()],
                       limit=1)


def revenue_per_customer_by_nation(model: MetricModel) -> DataFrame:
    """Revenue, unique customers and revenue per customer per nation."""
    return model.query(["total_revenue", "unique_customers", "revenue_per_customer"],
                       ["customer_nation"],
                       order_by=[_desc_nulls_last("total_revenue"), _asc_nulls_last("customer_nation")])


def approx_customers_by_month(model: MetricModel) -> DataFrame:
    """Exact order count and approximate distinct customers per month."""
    return model.query(["order_count", "approx_unique_customers"], ["order_month"],
                       order_by=[_asc_nulls_last("order_month")])


def approx_customers_by_nation(model: MetricModel) -> DataFrame:
    """Exact revenue and approximate distinct customers per nation."""
    out = model.query(["total_revenue", "approx_unique_customers"], ["customer_nation"],
                      order_by=[_desc_nulls_last("total_revenue"), _asc_nulls_last("customer_nation")])
    return out.withColumn(
        "approx_revenue_per_customer",
        F.try_divide(F.col("total_revenue").cast("double"), F.col("approx_unique_customers").cast("double")),
    )


def trailing_customers_by_day(model: MetricModel) -> DataFrame:
    """Distinct customers over the seven days before each order date."""
    return model.query(["t7d_customers"], ["order_date"], order_by=[_asc_nulls_last("order_date")])


def trailing_customers_by_month(model: MetricModel) -> DataFrame:
    """The seven-day measure reported at each month's last order date."""
    return model.query(["last_order_date", "t7d_customers"], ["order_month"],
                       order_by=[_asc_nulls_last("order_month")])


def revenue_by_year(model: MetricModel) -> DataFrame:
    """Revenue, orders and customers per order year, years ascending."""
    return model.query(["total_revenue", "order_count", "unique_customers"], ["order_year"],
                       order_by=[_asc_nulls_last("order_year")])


def trailing_customers_by_segment_month(model: MetricModel) -> DataFrame:
    """The seven-day measure per segment, at each (month, segment)'s last
    order date; the segment partitions the range, the month only picks the
    anchor day."""
    return model.query(["last_order_date", "t7d_customers"], ["order_month", "market_segment"],
                       order_by=[_asc_nulls_last("order_month"), _asc_nulls_last("market_segment")])


def sales_cube(model: MetricModel) -> DataFrame:
    """Headline measures for every combination of year, nation and segment,
    with all subtotals."""
    return model.cube(
        ["order_count", "total_revenue", "unique_customers", "avg_order_value", "revenue_per_customer"],
        ["order_year", "customer_nation", "market_segment"],
    )


def by_terms(model: MetricModel) -> DataFrame:
    """Revenue and AOV by industry and country, requested by synonyms."""
    return model.query_terms(["Revenue", "aov"], ["INDUSTRY", "country"],
                             order_by=[_asc_nulls_last("market_segment"), _asc_nulls_last("customer_nation")])


def formatted_segment_kpis(model: MetricModel) -> DataFrame:
    """Segment headline measures rendered as text by their declared formats."""
    measures = ["order_count", "total_revenue", "unique_customers", "avg_order_value",
                "revenue_per_customer", "t7d_customers"]
    df = model.query(measures, ["market_segment"],
                     order_by=[_desc_nulls_last("total_revenue"), _asc_nulls_last("market_segment")])
    return model.format(df).select("market_segment", *[f"{m}_text" for m in measures])


# The dashboard's datasets, by name.
DASHBOARD = {
    "kpis": kpis,
    "revenue_by_month": revenue_by_month,
    "revenue_by_segment": revenue_by_segment,
    "revenue_by_status": revenue_by_status,
    "top_customers": top_customers,
    "revenue_by_nation": revenue_by_nation,
    "orders_by_priority": orders_by_priority,
    "top_customer_segments": top_customer_segments,
}


def refresh_dashboard(model: MetricModel, path: str) -> dict[str, DataFrame]:
    """Every dashboard dataset from one materialized copy of the model."""
    shared = model.materialize(path)
    return {name: build(shared) for name, build in DASHBOARD.items()}


def dashboard_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the dashboard: the model is materialized once and every
    dataset is computed from it; returns each dataset's row count."""
    from functools import reduce

    datasets = refresh_dashboard(load_sales_model(spark, source_dir), new_work_dir(spark, "sales_model"))
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("dataset"), "row_count")
        for name, df in datasets.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)


# ---------------------------------------------- jobs over a source folder
def sales_cube_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the sales cube as a gold table that dashboards filter by grain."""
    lake = Lakehouse(spark, new_work_dir(spark, "sales_cube"))
    cube = sales_cube(load_sales_model(spark, source_dir))
    return lake.materialize(cube, "gold", "sales_cube", ("grain",), comment="Sales measures with all subtotals")


def _job(fn):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(load_sales_model(spark, source_dir))

    run.__name__ = fn.__name__ + "_job"
    run.__doc__ = fn.__doc__
    return run


kpis_job = _job(kpis)
revenue_by_month_job = _job(revenue_by_month)
revenue_by_segment_job = _job(revenue_by_segment)
revenue_by_status_job = _job(revenue_by_status)
top_customers_job = _job(top_customers)
revenue_by_nation_job = _job(revenue_by_nation)
orders_by_priority_job = _job(orders_by_priority)
top_customer_segments_job = _job(top_customer_segments)
open_fulfilled_by_segment_job = _job(open_fulfilled_by_segment)
metrics_by_month_segment_job = _job(metrics_by_month_segment)
best_segment_job = _job(best_segment)
top10_customers_job = _job(top10_customers)
busiest_nation_job = _job(busiest_nation)
aov_by_segment_job = _job(aov_by_segment)
high_priority_share_job = _job(high_priority_share)
best_nation_per_customer_job = _job(best_nation_per_customer)
revenue_per_customer_by_nation_job = _job(revenue_per_customer_by_nation)
approx_customers_by_month_job = _job(approx_customers_by_month)
approx_customers_by_nation_job = _job(approx_customers_by_nation)
trailing_customers_by_day_job = _job(trailing_customers_by_day)
trailing_customers_by_month_job = _job(trailing_customers_by_month)
by_terms_job = _job(by_terms)
revenue_by_year_job = _job(revenue_by_year)
trailing_customers_by_segment_month_job = _job(trailing_customers_by_segment_month)
formatted_segment_kpis_job = _job(formatted_segment_kpis)
