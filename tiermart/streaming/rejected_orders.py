"""Order changes that the drop rules keep out of silver: each with the rules it
breaks and what silver shows instead, and the repair of those whose codes are wrong
only in case or outer spaces."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermart.operators.quality import DROP, expect_or_drop
from tiermart.plans.order_system import SPECS
from tiermart.session import new_work_dir
from tiermart.sources.lake import Lakehouse
from tiermart.sources.tables import schema_of, stream_table
from tiermart.streaming.bronze import AVAILABLE_NOW, apply_trigger, await_all
from tiermart.streaming.medallion import silver_table
from tiermart.streaming.silver import SilverFlow

ORDERS = SPECS["order_feed"]
#: The columns with codes that a repair may tidy up.
CODES = ("o_orderstatus", "o_orderpriority")


def with_broken_rules(orders: DataFrame) -> DataFrame:
    """The rows that break a drop rule, with the rules' names in ``failed_rules``."""
    broken = [F.when(~r.passes(), F.lit(r.name)) for r in ORDERS.rules if r.action == DROP]
    return orders.withColumn("failed_rules", F.concat_ws(",", *broken)).where("failed_rules <> ''")


def quarantine(spark: SparkSession, source_dir: str, lake: Lakehouse) -> DataFrame:
    """Append newly arrived rejected rows to the quarantine table and return
    it. The file sink commits each batch once, so restarts repeat no row."""
    path = lake.table_path("silver", "orders_quarantine")
    writer = with_broken_rules(stream_table(spark, source_dir, "order_feed")).writeStream.format("parquet")
    writer = writer.option("checkpointLocation", lake.checkpoint("silver/orders_quarantine"))
    await_all({"order_feed": apply_trigger(writer, AVAILABLE_NOW).start(path)})
    return spark.read.schema(schema_of("order_feed").add("failed_rules", "string")).parquet(path)


def with_silver_state(rejected: DataFrame, silver: DataFrame) -> DataFrame:
    """Adds ``silver_state``: ``absent`` if silver lacks the order, ``behind``
    if the rejected row is a later version than silver's, else ``current``."""
    columns = silver.columns
    version = F.struct(*ORDERS.order_by, F.struct(*columns))
    stored = silver.select(F.col("o_orderkey").alias("_key"), version.alias("_stored"))
    state = F.when(F.col("_key").isNull(), "absent").when(version > F.col("_stored"), "behind").otherwise("current")
    return (
        rejected.join(stored, F.col("o_orderkey") == F.col("_key"), "left")
        .withColumn("silver_state", state)
        .drop("_key", "_stored")
    )


def rejected_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the order feed into silver and quarantine, and compare the two."""
    lake = Lakehouse(spark, new_work_dir(spark, "lakehouse"))
    rejected = quarantine(spark, source_dir, lake)
    return with_silver_state(rejected, silver_table(spark, source_dir, "order_feed", lake))


def with_tidy_codes(rejected: DataFrame) -> DataFrame:
    """The rows with outer spaces cut off their codes and a to z in upper case."""
    return rejected.withColumns(
        {c: F.translate(F.trim(c), string.ascii_lowercase, string.ascii_uppercase) for c in CODES}
    )


def repair_quarantine(spark: SparkSession, source_dir: str, lake: Lakehouse) -> DataFrame:
    """Merge repaired changes into silver and tell what became of each rejected one:
    ``applied`` if silver now holds it, ``outdated`` if a later version counts, or
    ``not_repairable``.

    The quarantine keeps every row as it arrived, and the outcomes are stored beside
    it. A second repair changes nothing.
    """
    columns = schema_of("order_feed").fieldNames()
    rejected = quarantine(spark, source_dir, lake).select(columns).distinct()
    silver_table(spark, source_dir, "order_feed", lake)
    repaired = expect_or_drop(with_tidy_codes(rejected), ORDERS.rules)
    flow = SilverFlow(lake, ORDERS)
    now = flow.snapshot.merge(repaired, ORDERS.keys, ORDERS.order_by, ORDERS.cluster_by)
    flow.publish()

    row = F.struct(*columns)
    held = now.select(F.col("o_orderkey").alias("_key"), row.alias("_held"))
    tidy = with_tidy_codes(rejected.withColumn("_arrived", row)).withColumn("_tidy", row)
    repairable = expect_or_drop(tidy.select(*columns, "_arrived", "_tidy"), ORDERS.rules).join(
        held, F.col("o_orderkey") == F.col("_key"), "left"
    )
    applied = F.when(F.col("_tidy").eqNullSafe(F.col("_held")), "applied").otherwise("outdated")
    rest = with_broken_rules(tidy).select("_arrived.*", F.lit("not_repairable").alias("outcome"))
    outcomes = repairable.select("_arrived.*", applied.alias("outcome")).unionByName(rest)
    return lake.materialize(outcomes, "silver", "orders_repairs", ("o_orderkey",), comment="What became of rejected orders")


def repair_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repair all quarantined order changes and report each."""
    outcomes = repair_quarantine(spark, source_dir, Lakehouse(spark, new_work_dir(spark, "lakehouse")))
    return outcomes.select("o_orderkey", "change_seq", "ingested_at", *CODES, "outcome")
