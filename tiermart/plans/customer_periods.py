"""Approximate distinct customers of any range of months, from one small stored
summary per order date.

Distinct counts of days don't add up, but sketches of days merge into the sketch
of their union. A question about a period therefore reads a few kilobytes a day
instead of the orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiermart.plans.metrics import MetricModel
from tiermart.plans.sales_model import load_sales_model
from tiermart.session import new_work_dir
from tiermart.sources.lake import Lakehouse

#: A sketch has 2**13 registers (8 KB); estimates have a standard error of 1.2%.
SKETCH_BITS = 13


def daily_customers(model: MetricModel) -> DataFrame:
    """``order_date, order_count, customers`` (a sketch) per date with orders."""
    return model.base_rows(["order_date"]).groupBy("order_date").agg(
        F.count("o_orderkey").alias("order_count"), F.hll_sketch_agg("o_custkey", SKETCH_BITS).alias("customers")
    )


def customers_by_period(daily: DataFrame) -> DataFrame:
    """Orders and estimated distinct customers for every range of months, from
    daily summaries. Days merge into months first, so the windows hold one row a
    month, however many orders there are."""
    months = daily.groupBy(F.trunc("order_date", "MM").alias("last_month")).agg(
        F.sum("order_count").alias("orders"), F.hll_union_agg("customers").alias("sketch")
    )
    so_far = F.collect_list("last_month").over(Window.orderBy("last_month"))
    growing = Window.partitionBy("first_month").orderBy("last_month")
    return months.withColumn("starts", so_far).withColumn("first_month", F.explode("starts")).select(
        "first_month",
        "last_month",
        F.sum("orders").over(growing).alias("order_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(growing)).alias("approx_unique_customers"),
    )


def customers_by_period_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the daily summaries, then answer every range of months from them."""
    lake = Lakehouse(spark, new_work_dir(spark, "customer_periods"))
    daily = daily_customers(load_sales_model(spark, source_dir))
    stored = lake.materialize(daily, "gold", "daily_customers", ("order_date",), comment="Customer sketch per order date")
    return customers_by_period(stored)
