"""Customer master data: editors' edits validated, stored as overrides and
laid over the current customers.

An edit sets a customer's display name and market segment. It is accepted
when the customer exists and the segment is one of the five known segments
exactly as written. Accepted edits apply in order of ``edited_at`` then
``edit_id``; per customer the last one wins and is stored as given, NULLs
included. Readers see the override where it holds a value and the customer's
own name or segment otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermart.operators.overrides import (
    OverrideTable,
    apply_overrides,
    classify_edits,
    latest_edit_per_key,
)
from tiermart.plans.order_system import current
from tiermart.session import new_work_dir
from tiermart.sources.lake import SnapshotTable
from tiermart.sources.tables import SourceTables

# The market segments an editor may choose.
SEGMENTS = ("AUTOMOBILE", "BUILDING", "FURNITURE", "HOUSEHOLD", "MACHINERY")

OVERRIDE_SCHEMA = "c_custkey BIGINT, display_name STRING, market_segment STRING, updated_at TIMESTAMP"
OVERRIDE_COLUMNS = ("display_name", "market_segment")
EDIT_ORDER = ("edited_at", "edit_id")


def validate(edits: DataFrame, customer_feed: DataFrame) -> DataFrame:
    """Every distinct edit with ``accepted`` and a rejection reason."""
    return classify_edits(
        edits,
        customer_feed,
        "c_custkey",
        {"market_segment": SEGMENTS},
        unknown_reason="unknown_customer",
        invalid_reason="invalid_segment",
    )


def accepted_edits(edits: DataFrame, customer_feed: DataFrame) -> DataFrame:
    """The distinct edits that pass validation."""
    return validate(edits, customer_feed).where("accepted").drop("accepted", "reason")


def winning_edits(edits: DataFrame, customer_feed: DataFrame) -> DataFrame:
    """The last accepted edit of each customer."""
    return latest_edit_per_key(accepted_edits(edits, customer_feed), "c_custkey", EDIT_ORDER)


def upsert_edits(table: OverrideTable, edits: DataFrame, customer_feed: DataFrame) -> DataFrame:
    """Store one batch of edits in the override table, stamped with each
    winning edit's ``edited_at``; rejected edits are never stored."""
    winners = winning_edits(edits, customer_feed)
    return table.upsert(winners, OVERRIDE_COLUMNS, F.col("edited_at"))


def with_overrides(customers: DataFrame, overrides: DataFrame) -> DataFrame:
    """``c_custkey, display_name, market_segment`` for every customer."""
    base = customers.select(
        "c_custkey",
        F.col("c_name").alias("display_name"),
        F.col("c_mktsegment").alias("market_segment"),
    )
    return apply_overrides(base, overrides, "c_custkey",
                           {"display_name": "display_name", "market_segment": "market_segment"})


def master_page(customers: DataFrame, overrides: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` customers by key, overrides applied, as editors see them."""
    first = customers.orderBy("c_custkey").limit(n)
    return with_overrides(first, overrides).orderBy("c_custkey")


def revenue_moved(customers: DataFrame, overrides: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers, orders and revenue per pair of original and effective segment.
    Orders are summed per customer before they meet the customers."""
    spent = orders.where("o_custkey IS NOT NULL").groupBy("o_custkey").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("o_totalprice").alias("revenue")
    )
    moves = with_overrides(customers, overrides).withColumnRenamed("market_segment", "effective_segment")
    originals = customers.select("c_custkey", F.col("c_mktsegment").alias("original_segment"))
    return (
        originals.join(moves, "c_custkey")
        .join(spent, F.col("c_custkey") == F.col("o_custkey"), "left")
        .groupBy("original_segment", "effective_segment")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            F.coalesce(F.sum("orders"), F.lit(0)).alias("order_count"),
            F.sum("revenue").cast("decimal(28,2)").alias("total_revenue"),
        )
    )


def override_table(spark: SparkSession, path: str) -> OverrideTable:
    """The keyed override table stored at ``path``."""
    return OverrideTable(SnapshotTable(spark, path), OVERRIDE_SCHEMA, "c_custkey")


def current_overrides(edits: DataFrame, customer_feed: DataFrame) -> DataFrame:
    """The override table that applying all edits to an empty one yields."""
    w = winning_edits(edits, customer_feed)
    return w.select("c_custkey", *OVERRIDE_COLUMNS, F.col("edited_at").alias("updated_at"))


# ---------------------------------------------- jobs over a source folder
def edit_validation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every submitted edit, accepted or rejected with a reason."""
    t = SourceTables(spark, source_dir)
    return validate(t.read("customer_edits"), t.read("customer_feed")).select(
        "edit_id", "c_custkey", "accepted", "reason"
    )


def overrides_upsert_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert all edits into a new, empty override table and return it."""
    t = SourceTables(spark, source_dir)
    table = override_table(spark, new_work_dir(spark, "customer_overrides"))
    return upsert_edits(table, t.read("customer_edits"), t.read("customer_feed"))


def customers_with_overrides_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every current customer with overrides laid over name and segment."""
    t = SourceTables(spark, source_dir)
    feed = t.read("customer_feed")
    return with_overrides(current(t, "customer_feed"), current_overrides(t.read("customer_edits"), feed))


def master_page_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first fifty customers by key, overrides applied."""
    t = SourceTables(spark, source_dir)
    feed = t.read("customer_feed")
    return master_page(current(t, "customer_feed"), current_overrides(t.read("customer_edits"), feed))


def revenue_moved_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue that edits move from one market segment to another."""
    t = SourceTables(spark, source_dir)
    overrides = current_overrides(t.read("customer_edits"), t.read("customer_feed"))
    return revenue_moved(current(t, "customer_feed", ["c_mktsegment"]), overrides, current(t, "order_feed", ["o_totalprice"]))
