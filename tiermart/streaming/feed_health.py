"""Health of the change feeds by hour of arrival: how much came, how much of it twice,
and which changes came late, without a number or with one already taken.

A change is judged only by what arrived before it, so an hour's figures stay as they
are when later hours come in.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiermart.functions.columns import content_hash
from tiermart.plans.order_system import SPECS
from tiermart.session import new_work_dir
from tiermart.sources.lake import Lakehouse
from tiermart.streaming.bronze import await_flows, read_bronze, start_bronze

FEEDS = ("order_feed", "lineitem_feed", "customer_feed", "part_feed", "supplier_feed", "partsupp_feed")


def health_by_hour(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per UTC hour in which rows of ``feed`` arrive.

    The highest earlier number of a key comes from one row per key and hour, then from
    the rows of the same hour, so a key with very many changes is spread over tasks.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("ingested_at") / 3600) * 3600)
    changes = (
        feed.select(*keys, "change_seq", "ingested_at", hour.alias("arrival_hour"), content_hash(feed.columns).alias("content"))
        .groupBy(*keys, "change_seq", "ingested_at", "arrival_hour", "content")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    hours = changes.groupBy(*keys, "arrival_hour").agg(F.max("change_seq").alias("highest"))
    before = Window.partitionBy(*keys).orderBy("arrival_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(*keys, "arrival_hour", F.max("highest").over(before).alias("highest_before"))
    earlier = Window.partitionBy(*keys, "arrival_hour").orderBy(F.unix_micros("ingested_at")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    # changes without a number conflict with none; their content spreads them
    unnumbered = F.when(F.col("change_seq").isNull(), F.col("content"))
    first_use = F.min("ingested_at").over(Window.partitionBy(*keys, "change_seq", unnumbered))
    judged = (
        changes.withColumns({"highest_in_hour": F.max("change_seq").over(earlier), "first_use": first_use})
        .join(hours, [*keys, "arrival_hour"])
    )
    numbered = F.col("change_seq").isNotNull()
    return judged.groupBy("arrival_hour").agg(
        F.sum("copies").alias("row_count"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        F.count_if(~numbered).alias("unsequenced_changes"),
        F.count_if(F.col("change_seq") < F.greatest("highest_before", "highest_in_hour")).alias("late_changes"),
        F.count_if(numbered & (F.col("ingested_at") > F.col("first_use"))).alias("conflicting_changes"),
    )


def feed_health(spark: SparkSession, source_dir: str, lake: Lakehouse, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take newly arrived rows into bronze, then store and return the report."""
    await_flows(*start_bronze(spark, source_dir, lake, FEEDS, max_files_per_trigger=max_files_per_trigger))
    reports = [
        health_by_hour(read_bronze(lake, name), SPECS[name].keys).select(F.lit(name).alias("feed"), "*") for name in FEEDS
    ]
    report = reduce(DataFrame.unionByName, reports)
    return lake.materialize(report, "gold", "feed_health_by_hour", ("feed", "arrival_hour"), comment="Arrivals by hour")


def feed_health_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hourly report of all change feeds."""
    return feed_health(spark, source_dir, Lakehouse(spark, new_work_dir(spark, "lakehouse")))
