"""Every version of every customer, with the range of change numbers in which
it held.

Versions are merged by (customer, change number) as they arrive; the ranges
follow from their order, so a late change splits the range it falls into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiermart.operators.latest import FEED_ORDER
from tiermart.plans.order_system import TableSpec
from tiermart.session import new_work_dir
from tiermart.sources.lake import Lakehouse
from tiermart.sources.tables import schema_of, stream_table
from tiermart.streaming.bronze import await_flows
from tiermart.streaming.silver import SilverFlow

VERSIONS = TableSpec("customer_feed", "customer_versions", ("c_custkey", "change_seq"), FEED_ORDER, ("c_custkey",), ())
#: Change numbers that one window covers at most, so that a customer with very
#: many versions is spread over tasks.
BLOCK = 100_000


def validity_ranges(versions: DataFrame) -> DataFrame:
    """Adds ``start_seq``, ``end_seq`` (the next version's start, NULL for the
    last) and ``is_current``. A version without number is the earliest."""
    blocks = versions.withColumn("_block", F.floor(F.col("change_seq") / BLOCK))
    starts = blocks.groupBy("c_custkey", "_block").agg(F.min("change_seq").alias("_start"))
    following = starts.select(
        F.col("c_custkey").alias("_customer"),
        F.col("_block").alias("_of"),
        F.lead("_start").over(Window.partitionBy("c_custkey").orderBy("_block")).alias("_following"),
    )
    next_in_block = F.lead("change_seq").over(Window.partitionBy("c_custkey", "_block").orderBy("change_seq"))
    same = F.col("c_custkey").eqNullSafe(F.col("_customer")) & F.col("_block").eqNullSafe(F.col("_of"))
    end = F.coalesce("_next", "_following")
    return blocks.withColumn("_next", next_in_block).join(following, same).select(
        *[c for c in versions.columns if c not in FEED_ORDER],
        F.col("change_seq").alias("start_seq"),
        end.alias("end_seq"),
        end.isNull().alias("is_current"),
    )


def customer_history(spark: SparkSession, source_dir: str, lake: Lakehouse,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge newly arrived customer changes into the history and return it."""
    flow = SilverFlow(lake, VERSIONS)
    stream = stream_table(spark, source_dir, "customer_feed", max_files_per_trigger)
    await_flows({"customer_feed": flow.start(stream)}, {"customer_feed": flow})
    return validity_ranges(flow.read(schema_of("customer_feed")))


def customer_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole history of every customer."""
    return customer_history(spark, source_dir, Lakehouse(spark, new_work_dir(spark, "lakehouse")))
