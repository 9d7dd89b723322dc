"""Bursts of activity per customer: order changes that arrive within a day of each
other form one session.

The changes are kept as a narrow table that a stream appends to, and sessions are
derived from it. A change that is read late can therefore still join two sessions,
which a session window behind a watermark would not allow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiermart.functions.columns import content_hash
from tiermart.session import new_work_dir
from tiermart.sources.lake import Lakehouse
from tiermart.sources.tables import stream_table
from tiermart.streaming.bronze import AVAILABLE_NOW, apply_trigger, await_all

GAP_HOURS = 24
CHANGES = "o_custkey BIGINT, o_orderkey BIGINT, ingested_at TIMESTAMP, content BIGINT"


def customer_changes(feed: DataFrame) -> DataFrame:
    """The order changes of known customers. ``content`` tells changes of an order
    that arrive at the same moment apart from copies."""
    return feed.where("o_custkey IS NOT NULL").select("o_custkey", "o_orderkey", "ingested_at", content_hash(feed.columns).alias("content"))


def sessions(changes: DataFrame) -> DataFrame:
    """One row per customer and session; copies of a change count once.

    Changes within one span of ``GAP_HOURS`` always share a session, so they are
    summed first: the window holds one row per customer and span, also for a
    customer with most of the orders.
    """
    span = F.floor(F.unix_seconds("ingested_at") / (GAP_HOURS * 3600)).alias("span")
    orders = changes.distinct().groupBy("o_custkey", span, "o_orderkey").agg(
        F.min("ingested_at").alias("first"), F.max("ingested_at").alias("last"), F.count(F.lit(1)).alias("changes")
    )
    spans = orders.groupBy("o_custkey", "span").agg(F.min("first").alias("begin"), F.max("last").alias("end"))
    in_time = Window.partitionBy("o_custkey").orderBy("span")
    quiet = F.col("begin") - F.lag("end").over(in_time) <= F.expr(f"INTERVAL '{GAP_HOURS}' HOUR")
    starts = spans.withColumn("opens", F.when(F.coalesce(quiet, F.lit(False)), None).otherwise(F.col("begin"))).select(
        "o_custkey", "span", F.last("opens", ignorenulls=True).over(in_time).alias("session_start")
    )
    return orders.join(starts, ["o_custkey", "span"]).groupBy("o_custkey", "session_start").agg(
        F.max("last").alias("session_end"),
        F.sum("changes").alias("change_count"),
        F.count_distinct("o_orderkey").alias("order_count"),
    )


def order_sessions(spark: SparkSession, source_dir: str, lake: Lakehouse,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Append newly arrived changes, then rebuild, store and return the session
    table. The file sink commits each batch once, so restarts repeat no change."""
    path = lake.table_path("silver", "customer_changes")
    stream = customer_changes(stream_table(spark, source_dir, "order_feed", max_files_per_trigger))
    writer = stream.writeStream.format("parquet").option("checkpointLocation", lake.checkpoint("silver/customer_changes"))
    await_all({"order_feed": apply_trigger(writer, AVAILABLE_NOW).start(path)})
    found = sessions(spark.read.schema(CHANGES).parquet(path))
    return lake.materialize(found, "gold", "customer_order_sessions", ("o_custkey",), comment="Bursts of order changes")


def order_sessions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All sessions of every customer."""
    return order_sessions(spark, source_dir, Lakehouse(spark, new_work_dir(spark, "lakehouse")))
