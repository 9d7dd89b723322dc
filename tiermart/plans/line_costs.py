"""What an order line's goods cost when the line arrived, and what they cost now.

Profit that was reported once stays as it was when suppliers change their offers:
it is computed from the cost known at the time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermart.operators.as_of import as_of
from tiermart.operators.latest import FEED_ORDER
from tiermart.plans.order_system import current
from tiermart.sources.tables import SourceTables

OFFER = ("ps_partkey", "ps_suppkey")


def current_lines(feed: DataFrame) -> DataFrame:
    """Each line's current part and supplier, and when its first change arrived."""
    row = F.struct("l_orderkey", "l_partkey", "l_suppkey")
    latest = F.max(F.struct(*FEED_ORDER, row.alias("row"))).alias("latest")
    return feed.groupBy("l_orderkey", "l_linenumber").agg(latest, F.min("ingested_at").alias("first_arrived_at")).select(
        "l_orderkey", "l_linenumber", "latest.row.l_partkey", "latest.row.l_suppkey", "first_arrived_at"
    )


def line_costs(lines: DataFrame, offer_changes: DataFrame, offers: DataFrame) -> DataFrame:
    """``lines`` with ``cost_at_arrival`` and ``current_cost``. ``offers`` holds the
    current rows of ``offer_changes``."""
    asked = lines.withColumns({"ps_partkey": F.col("l_partkey"), "ps_suppkey": F.col("l_suppkey")})
    known = as_of(asked, "first_arrived_at", offer_changes, "ingested_at", OFFER, FEED_ORDER, ["ps_supplycost"])
    now = offers.select(*OFFER, F.col("ps_supplycost").alias("current_cost"))
    return known.withColumnRenamed("ps_supplycost", "cost_at_arrival").join(now, list(OFFER), "left").select(
        *lines.columns, "cost_at_arrival", "current_cost"
    )


def line_costs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Costs of every current order line."""
    tables = SourceTables(spark, source_dir)
    offers = current(tables, "partsupp_feed", ["ps_supplycost"])
    return line_costs(current_lines(tables.read("lineitem_feed")), tables.read("partsupp_feed"), offers)
