"""Alerts for orders whose lines, and lines whose order, stay away too long.

Both feeds run through one stream. Per order it keeps when each side was first and
last heard of; minima and maxima merge in any order, so late files, replayed batches
and restarts end in the same table, and an order is reported once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermart.session import new_work_dir
from tiermart.sources.lake import Lakehouse
from tiermart.sources.tables import stream_table
from tiermart.streaming.bronze import AVAILABLE_NOW, apply_trigger, await_all

#: How long the side that comes first waits for the other.
PATIENCE_HOURS = 30 * 24


def arrivals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """First and last arrival on each side, still one row per feed row."""
    def side(feed: DataFrame, key: str, name: str) -> DataFrame:
        seen = {n: F.col("ingested_at") if n == name else F.lit(None).cast("timestamp") for n in ("order", "lines")}
        return feed.select(
            F.col(key).alias("order_key"),
            *[at.alias(f"{bound}_{n}") for bound in ("first", "last") for n, at in seen.items()],
        )

    return side(orders, "o_orderkey", "order").unionByName(side(lines, "l_orderkey", "lines"))


def merged(found: DataFrame) -> DataFrame:
    """One row per order."""
    bounds = [c for c in found.columns if c != "order_key"]
    return found.groupBy("order_key").agg(*[(F.min if c.startswith("first") else F.max)(c).alias(c) for c in bounds])


def overdue(orders: DataFrame) -> DataFrame:
    """Orders whose other side came after its time, or not at all.

    Time has passed up to the moment that both feeds have reached; whatever is due
    later has no alert yet.
    """
    latest = orders.agg(F.max("last_order").alias("o"), F.max("last_lines").alias("l"))
    reached = latest.select(F.when(F.col("o").isNotNull() & F.col("l").isNotNull(), F.least("o", "l"))).scalar()
    both = F.col("first_order").isNotNull() & F.col("first_lines").isNotNull()
    order_first = F.coalesce(F.col("first_order") <= F.col("first_lines"), F.col("first_order").isNotNull())
    due = F.col("waiting_since") + F.expr(f"INTERVAL '{PATIENCE_HOURS}' HOUR")
    return orders.select(
        "order_key",
        F.when(order_first, "lines").otherwise("order").alias("missing"),
        F.least("first_order", "first_lines").alias("waiting_since"),
        F.when(both, F.greatest("first_order", "first_lines")).alias("resolved_at"),
    ).where((due <= reached) & (F.col("resolved_at").isNull() | (F.col("resolved_at") > due)))


def completeness_alerts(spark: SparkSession, source_dir: str, lake: Lakehouse,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in newly arrived rows of both feeds, then store and return all alerts."""
    table = lake.snapshot("silver", "order_arrivals")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new = merged(batch)
        table.write_next(merged(table.read_or_empty(new.schema).unionByName(new)), ("order_key",))
        table.prune_own()

    stream = arrivals(*[stream_table(spark, source_dir, f, max_files_per_trigger) for f in ("order_feed", "lineitem_feed")])
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", lake.checkpoint("silver/order_arrivals")
    )
    await_all({"arrivals": apply_trigger(writer, AVAILABLE_NOW).start()})
    alerts = overdue(table.read_or_empty(stream.schema))
    return lake.materialize(alerts, "gold", "feed_completeness_alerts", ("order_key",), comment="Orders with a side missing")


def completeness_alerts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All alerts over both feeds."""
    return completeness_alerts(spark, source_dir, Lakehouse(spark, new_work_dir(spark, "lakehouse")))
