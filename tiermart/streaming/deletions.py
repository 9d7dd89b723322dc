"""Orders that the source deletes leave silver and gold, with their lines.

A deletion is a change like any other: it competes with the order's other changes
by version, and the winner is remembered. So a deleted order stays away when an
older change arrives late, and comes back if a later change restores it.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermart.operators.latest import FEED_ORDER
from tiermart.operators.quality import DROP, Rule, expect_or_drop
from tiermart.plans.order_system import SPECS
from tiermart.plans.star_schema import GOLD_CLUSTER_BY, gold_tables
from tiermart.sources.lake import Lakehouse
from tiermart.sources.tables import MEDALLION_SOURCES, schema_of
from tiermart.streaming.bronze import await_flows, publish_bronze, read_bronze, start_bronze, stream_bronze
from tiermart.streaming.medallion import current_silver
from tiermart.streaming.silver import SilverFlow

MARK = "is_deletion"
# Both tables only keep what the stored orders and lines are made from, so their
# rows are not laid out by date, which would shuffle them once more.
ORDERS = replace(
    SPECS["order_feed"],
    silver="order_states",
    cluster_by=(),
    rules=tuple(Rule(r.name, f"{MARK} OR ({r.predicate})", r.action) for r in SPECS["order_feed"].rules if r.action == DROP),
)
LINES = replace(SPECS["lineitem_feed"], silver="all_lines", cluster_by=())


def refresh(spark: SparkSession, source_dir: str, lake: Lakehouse, deletion: str,
            max_files_per_trigger: int | None = None) -> dict[str, DataFrame]:
    """One update of bronze, silver and the order fact. ``deletion`` is a SQL
    condition on order changes, for example ``operation = 'D'``.

    Returns the stored tables ``orders``, ``lineitem`` and ``fact_order``. Run it
    again to take in new files, or after a failure.
    """
    await_flows(*start_bronze(spark, source_dir, lake, max_files_per_trigger=max_files_per_trigger))
    publish_bronze(lake)
    marked = F.coalesce(F.expr(deletion), F.lit(False)).alias(MARK)
    flows = {s: SilverFlow(lake, {"order_feed": ORDERS, "lineitem_feed": LINES}.get(s, SPECS[s])) for s in MEDALLION_SOURCES}
    streams = {s: stream_bronze(lake, s, max_files_per_trigger=max_files_per_trigger) for s in MEDALLION_SOURCES}
    streams["order_feed"] = streams["order_feed"].select("*", marked)
    await_flows({s: flows[s].start(streams[s]) for s in MEDALLION_SOURCES}, flows)

    states = flows["order_feed"].read(schema_of("order_feed").add(MARK, "boolean"))
    lines = flows["lineitem_feed"].read(schema_of("lineitem_feed"))
    gone = states.where(MARK).select(F.col("o_orderkey").alias("l_orderkey"))
    stored = {
        "orders": lake.materialize(states.where(~F.col(MARK)).drop(MARK), "silver", "orders", SPECS["order_feed"].cluster_by),
        "lineitem": lake.materialize(
            lines.join(gone, "l_orderkey", "left_anti").select(lines.columns), "silver", "lineitem", SPECS["lineitem_feed"].cluster_by
        ),
    }
    fact = gold_tables(current_silver(spark, lake) | stored)["fact_order"]
    return stored | {"fact_order": lake.materialize(fact, "gold", "fact_order", GOLD_CLUSTER_BY["fact_order"])}


def deletion_report(lake: Lakehouse, deletion: str) -> DataFrame:
    """One row per order with a deletion: its ``state`` (``deleted`` or
    ``restored``), ``deleted_seq`` of its latest deletion, ``late_changes`` (distinct
    older versions that arrived after it) and ``removed_lines``."""
    changes = read_bronze(lake, "order_feed")
    version = F.struct(*FEED_ORDER, F.struct(*changes.columns).alias("row"))
    versions = expect_or_drop(
        changes.withColumn(MARK, F.coalesce(F.expr(deletion), F.lit(False))), ORDERS.rules
    ).select("o_orderkey", MARK, version.alias("version"))
    latest = versions.groupBy("o_orderkey").agg(
        F.max(F.when(F.col(MARK), F.col("version"))).alias("deletion"),
        F.max(F.when(~F.col(MARK), F.col("version"))).alias("kept"),
    ).where("deletion IS NOT NULL")
    older = (F.col("version") < F.col("deletion")) & (F.col("version.ingested_at") > F.col("deletion.ingested_at"))
    late = (
        versions.where(~F.col(MARK)).join(latest, "o_orderkey").where(older)
        .select("o_orderkey", "version").distinct().groupBy("o_orderkey").agg(F.count("*").alias("late_changes"))
    )
    lines = read_bronze(lake, "lineitem_feed").groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(
        F.count_distinct("l_linenumber").alias("lines")
    )
    restored = F.coalesce(F.col("kept") > F.col("deletion"), F.lit(False))
    return latest.join(late, "o_orderkey", "left").join(lines, "o_orderkey", "left").select(
        "o_orderkey",
        F.when(restored, "restored").otherwise("deleted").alias("state"),
        F.col("deletion.change_seq").alias("deleted_seq"),
        F.coalesce("late_changes", F.lit(0)).alias("late_changes"),
        F.when(restored, 0).otherwise(F.coalesce("lines", F.lit(0))).alias("removed_lines"),
    )
