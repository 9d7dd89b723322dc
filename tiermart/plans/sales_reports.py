"""Operational sales reports over all current orders and lines.

Unlike the sales model these read every current order (no date filter) and
use inner joins where a report needs customer or nation attributes, so an
order without a matching customer drops out of those reports only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermart.functions.columns import (
    decode_or_keep,
    format_currency_compact,
    format_grouped,
    month_of,
    net_amount,
)
from tiermart.plans.order_system import current
from tiermart.sources.tables import SourceTables

# Display labels of order status codes in the sales app.
STATUS_LABELS = {"O": "Open", "F": "Fulfilled", "P": "Pending"}


def sales_kpis(orders: DataFrame) -> DataFrame:
    """Order count, revenue, mean order value and distinct customers."""
    return orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("o_totalprice").alias("total_revenue"),
        F.avg(F.col("o_totalprice").cast("double")).alias("avg_order_value"),
        F.count_distinct("o_custkey").alias("unique_customers"),
    )


def sales_monthly(orders: DataFrame) -> DataFrame:
    """Revenue and order count per month of order date, months ascending."""
    return (
        orders.groupBy(month_of("o_orderdate").alias("order_month"))
        .agg(F.sum("o_totalprice").alias("monthly_revenue"), F.count(F.lit(1)).alias("order_count"))
        .orderBy(F.col("order_month").asc_nulls_last())
    )


def sales_by_segment(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue and order count per segment for orders with a matching customer."""
    joined = orders.join(customers, orders.o_custkey == customers.c_custkey, "inner")
    return (
        joined.groupBy(F.col("c_mktsegment").alias("market_segment"))
        .agg(F.sum("o_totalprice").alias("total_revenue"), F.count(F.lit(1)).alias("order_count"))
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("market_segment").asc_nulls_last())
    )


def sales_by_status(orders: DataFrame) -> DataFrame:
    """Order count per raw status code, with its display label."""
    return (
        orders.groupBy(F.col("o_orderstatus").alias("order_status"))
        .agg(F.count(F.lit(1)).alias("order_count"))
        .withColumn("label", decode_or_keep("order_status", STATUS_LABELS))
        .orderBy(F.col("order_count").desc(), F.col("order_status").asc_nulls_last())
    )


def sales_top_customers(orders: DataFrame, customers: DataFrame, nations: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` (name, segment, nation) groups by revenue, inner joins."""
    n = nations.select("n_nationkey", "n_name")
    joined = (
        orders.join(customers, orders.o_custkey == customers.c_custkey, "inner")
        .join(n, F.col("c_nationkey") == F.col("n_nationkey"), "inner")
    )
    group = [F.col("c_name").alias("customer_name"), F.col("c_mktsegment").alias("market_segment"),
             F.col("n_name").alias("nation")]
    return (
        joined.groupBy(*group)
        .agg(
            F.sum("o_totalprice").alias("total_revenue"),
            F.count(F.lit(1)).alias("total_orders"),
            F.avg(F.col("o_totalprice").cast("double")).alias("avg_order_value"),
        )
        .orderBy(
            F.col("total_revenue").desc_nulls_last(),
            *[F.col(c).asc_nulls_last() for c in ("customer_name", "market_segment", "nation")],
        )
        .limit(k)
    )


def sales_by_ship_mode(lines: DataFrame) -> DataFrame:
    """Gross and net revenue, mean discount and line count per ship mode."""
    return (
        lines.groupBy(F.col("l_shipmode").alias("ship_mode"))
        .agg(
            F.sum("l_extendedprice").alias("gross_revenue"),
            F.sum(net_amount("l_extendedprice", "l_discount")).alias("net_revenue"),
            F.avg(F.col("l_discount").cast("double")).alias("avg_discount"),
            F.count(F.lit(1)).alias("line_count"),
        )
        .orderBy(F.col("gross_revenue").desc_nulls_last(), F.col("ship_mode").asc_nulls_last())
    )


def sales_kpis_formatted(orders: DataFrame) -> DataFrame:
    """The headline figures as display text for the app's tiles."""
    k = sales_kpis(orders)
    return k.select(
        format_grouped("total_orders").alias("total_orders_text"),
        format_currency_compact("total_revenue").alias("total_revenue_text"),
        format_grouped("avg_order_value", "$").alias("avg_order_value_text"),
        format_grouped("unique_customers").alias("unique_customers_text"),
    )


# ---------------------------------------------- jobs over a source folder
def _orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return current(SourceTables(spark, source_dir), "order_feed", ["o_orderdate"])


def sales_kpis_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures over all current orders."""
    return sales_kpis(_orders(spark, source_dir))


def sales_monthly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue and order count over all current orders."""
    return sales_monthly(_orders(spark, source_dir))


def sales_by_segment_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and orders per segment, current orders inner-joined to current customers."""
    t = SourceTables(spark, source_dir)
    return sales_by_segment(current(t, "order_feed", ["o_totalprice"]), current(t, "customer_feed", ["c_mktsegment"]))


def sales_by_status_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order count and label per status code over all current orders."""
    return sales_by_status(_orders(spark, source_dir))


def sales_top_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top twenty (name, segment, nation) groups by revenue over current orders."""
    t = SourceTables(spark, source_dir)
    return sales_top_customers(current(t, "order_feed", ["o_totalprice"]), current(t, "customer_feed", ["c_mktsegment"]),
                               t.read("nation_ref"))


def sales_by_ship_mode_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross and net revenue per ship mode over all current order lines."""
    return sales_by_ship_mode(current(SourceTables(spark, source_dir), "lineitem_feed", ["l_shipmode"]))


def sales_kpis_formatted_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures as display text."""
    return sales_kpis_formatted(_orders(spark, source_dir))
