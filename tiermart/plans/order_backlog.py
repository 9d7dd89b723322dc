"""Open orders per market segment at the end of each day, as known on that day.

Later changes never restate an earlier day. Instead of replaying the feeds for every
day, each change is turned into what it adds to and takes from the backlog on the day
it arrives; running sums give the level of every day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiermart.operators.latest import FEED_ORDER
from tiermart.operators.quality import expect_or_drop
from tiermart.plans.order_system import SPECS
from tiermart.session import new_work_dir
from tiermart.sources.lake import Lakehouse
from tiermart.sources.tables import SourceTables

OPEN = "O"


def arrival_day() -> Column:
    """The UTC date on which a row arrived, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds("ingested_at") / 86400).cast("int"))


def daily_versions(feed: DataFrame, key: str, last_column: str) -> DataFrame:
    """``key, day, version``: the latest version of each key among the rows of a day;
    ``version.row`` holds the columns up to ``last_column``."""
    columns = feed.columns[: feed.columns.index(last_column) + 1]
    version = F.struct(*FEED_ORDER, F.struct(*columns).alias("row"))
    return feed.groupBy(key, arrival_day().alias("day")).agg(F.max(version).alias("version"))


def customer_deltas(orders: DataFrame) -> DataFrame:
    """How each customer's open orders change, per day: ``customer, day, orders, value``."""
    history = Window.partitionBy("o_orderkey").orderBy("day")
    states = daily_versions(orders, "o_orderkey", "o_totalprice").withColumn("now", F.max("version").over(history)["row"])
    states = states.withColumn("before", F.lag("now").over(history))

    def part(state: str, sign: int) -> Column:
        is_open = F.col(state)["o_orderstatus"] == OPEN
        return F.when(is_open, F.struct(
            F.col(state)["o_custkey"].alias("customer"), F.lit(sign).alias("orders"),
            (F.col(state)["o_totalprice"] * sign).cast("decimal(28,2)").alias("value")))

    parts = states.select("day", F.explode(F.array_compact(F.array(part("now", 1), part("before", -1)))).alias("part"))
    return parts.select("day", "part.*").groupBy("customer", "day").agg(
        F.sum("orders").alias("orders"), F.sum("value").cast("decimal(28,2)").alias("value")
    )


def segment_deltas(deltas: DataFrame, customers: DataFrame) -> DataFrame:
    """How each segment's backlog changes, per day. A customer who moves to another
    segment takes all open orders along. Orders and segments share one timeline with a
    row per customer and day, so they need no join."""
    versions = daily_versions(customers, "c_custkey", "c_mktsegment").withColumnRenamed("c_custkey", "customer")
    days = deltas.unionByName(versions, allowMissingColumns=True).groupBy("customer", "day").agg(
        F.sum("orders").alias("orders"), F.sum("value").alias("value"), F.max("version").alias("version")
    )
    history = Window.partitionBy("customer").orderBy("day")
    level = F.struct(
        F.max("version").over(history)["row"]["c_mktsegment"].alias("market_segment"),
        F.coalesce(F.sum("orders").over(history), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("value").over(history), F.lit(0)).cast("decimal(28,2)").alias("value"),
    )
    levels = days.select("customer", "day", level.alias("now")).withColumn("before", F.lag("now").over(history))
    now = levels.select("day", "now.*")
    before = levels.where("before IS NOT NULL").select("day", "before.*").withColumns(
        {"orders": -F.col("orders"), "value": (-F.col("value")).cast("decimal(28,2)")}
    )
    return now.unionByName(before).groupBy("market_segment", "day").agg(
        F.sum("orders").alias("orders"), F.sum("value").alias("value")
    )


def backlog_by_day(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Open orders and their value per segment, on every day that order changes arrive."""
    arrivals = orders.select(arrival_day().alias("snapshot_date")).distinct()
    last = arrivals.agg(F.max("snapshot_date")).scalar()
    history = Window.partitionBy("market_segment").orderBy("day")
    valid = expect_or_drop(orders, SPECS["order_feed"].rules)
    levels = segment_deltas(customer_deltas(valid), customers).select(
        "market_segment",
        "day",
        F.coalesce(F.date_sub(F.lead("day").over(history), 1), last).alias("until"),
        F.sum("orders").over(history).alias("open_orders"),
        F.sum("value").over(history).cast("decimal(28,2)").alias("open_value_usd"),
    )
    lasting = levels.where((F.col("open_orders") > 0) & (F.col("day") <= F.col("until")))
    return (
        lasting.withColumn("snapshot_date", F.explode(F.sequence("day", "until")))
        .join(arrivals, "snapshot_date", "left_semi")
        .select("snapshot_date", "market_segment", "open_orders", "open_value_usd")
    )


def backlog_by_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and return the backlog of every day."""
    tables = SourceTables(spark, source_dir)
    lake = Lakehouse(spark, new_work_dir(spark, "order_backlog"))
    backlog = backlog_by_day(tables.read("order_feed"), tables.read("customer_feed"))
    return lake.materialize(backlog, "gold", "order_backlog_by_day", ("snapshot_date",), comment="Open orders by day")
