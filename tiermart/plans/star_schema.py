"""The star schema: enriched orders, three dimensions and the order-line fact.

Two builds share these functions. The incremental pipeline builds the
dimensions with hashed surrogate ids and the fact over silver (valid orders,
left joins, so a line survives without its order). The batch build omits the
ids and inner-joins lines to enriched orders. Missing geography becomes
``'Unknown'``; a missing customer segment stays NULL.

Joins are declared and left to the planner, which broadcasts a side only if
its size is known to be small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermart.functions.columns import lag_days, net_amount, surrogate_key
from tiermart.operators.latest import latest_per_key
from tiermart.operators.lookups import join_geography
from tiermart.plans.order_system import current, valid_current_orders
from tiermart.session import new_work_dir
from tiermart.sources.lake import Lakehouse
from tiermart.sources.tables import SourceTables

ORDERS_ENRICHED_COLUMNS = (
    "o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate",
    "o_orderpriority", "o_clerk", "o_shippriority",
)


def orders_enriched(orders: DataFrame, customers: DataFrame, nations: DataFrame, regions: DataFrame) -> DataFrame:
    """Orders with their customer's segment, nation and region."""
    c = customers.select(
        F.col("c_custkey").alias("_ck"),
        F.col("c_mktsegment").alias("customer_segment"),
        F.col("c_nationkey").alias("_cn"),
    )
    joined = orders.select(*ORDERS_ENRICHED_COLUMNS).join(c, F.col("o_custkey") == F.col("_ck"), "left")
    out = join_geography(joined, "_cn", nations, regions, "customer_nation", "customer_region")
    return out.select(*ORDERS_ENRICHED_COLUMNS, "customer_segment", "customer_nation", "customer_region")


def dim_customer(customers: DataFrame, nations: DataFrame, regions: DataFrame, with_id: bool = True) -> DataFrame:
    """Customer dimension: renamed attributes, nation and region names
    defaulted to 'Unknown', and optionally the hashed surrogate id."""
    base = customers.select(
        F.col("c_custkey").alias("customer_key"),
        F.col("c_name").alias("customer_name"),
        F.col("c_address").alias("customer_address"),
        F.col("c_phone").alias("customer_phone"),
        F.col("c_acctbal").alias("customer_acctbal"),
        F.col("c_mktsegment").alias("customer_segment"),
        F.col("c_nationkey").alias("_nk"),
    )
    out = join_geography(base, "_nk", nations, regions, "customer_nation", "customer_region").drop("_nk")
    cols = ["customer_key", "customer_name", "customer_address", "customer_phone",
            "customer_acctbal", "customer_segment", "customer_nation", "customer_region"]
    if with_id:
        return out.select(surrogate_key("customer_key").alias("customer_id"), *cols)
    return out.select(*cols)


def dim_part(parts: DataFrame, with_id: bool = True) -> DataFrame:
    """Part dimension: renamed attributes and optionally the hashed surrogate id."""
    cols = [
        F.col("p_partkey").alias("part_key"),
        F.col("p_name").alias("part_name"),
        F.col("p_mfgr").alias("part_manufacturer"),
        F.col("p_brand").alias("part_brand"),
        F.col("p_type").alias("part_type"),
        F.col("p_size").alias("part_size"),
        F.col("p_container").alias("part_container"),
        F.col("p_retailprice").alias("part_retail_price"),
        F.col("p_comment").alias("part_comment"),
    ]
    if with_id:
        return parts.select(surrogate_key("p_partkey").alias("part_id"), *cols)
    return parts.select(*cols)


def dim_supplier(suppliers: DataFrame, nations: DataFrame, regions: DataFrame, with_id: bool = True) -> DataFrame:
    """Supplier dimension without the balance: renamed attributes, defaulted
    geography, and optionally the hashed surrogate id."""
    base = suppliers.select(
        F.col("s_suppkey").alias("supplier_key"),
        F.col("s_name").alias("supplier_name"),
        F.col("s_address").alias("supplier_address"),
        F.col("s_phone").alias("supplier_phone"),
        F.col("s_nationkey").alias("_nk"),
    )
    out = join_geography(base, "_nk", nations, regions, "supplier_nation", "supplier_region").drop("_nk")
    cols = ["supplier_key", "supplier_name", "supplier_address", "supplier_phone",
            "supplier_nation", "supplier_region"]
    if with_id:
        return out.select(surrogate_key("supplier_key").alias("supplier_id"), *cols)
    return out.select(*cols)


FACT_COLUMNS = (
    "calendar_order_key", "calendar_commit_key", "calendar_receipt_key", "calendar_ship_key",
    "customer_key", "part_key", "supplier_key", "order_header_code", "order_line_code",
    "order_quantity", "order_extended_price_usd", "order_discount_usd", "order_tax_usd",
    "part_supply_cost_usd", "order_commit_lag_days", "order_receipt_lag_days", "order_ship_lag_days",
)


def _fact(lines: DataFrame, orders: DataFrame, offers: DataFrame, how: str,
          order_extra: tuple[str, ...] = ()) -> DataFrame:
    o = orders.select(
        F.col("o_orderkey").alias("_ok"),
        F.col("o_orderdate").cast("date").alias("_od"),
        F.col("o_custkey").alias("_ck"),
        *order_extra,
    )
    ps = offers.select(
        F.col("ps_partkey").alias("_pp"), F.col("ps_suppkey").alias("_ps"), F.col("ps_supplycost").alias("_cost")
    )
    j = (
        lines.join(o, F.col("l_orderkey") == F.col("_ok"), how)
        .join(ps, (F.col("l_partkey") == F.col("_pp")) & (F.col("l_suppkey") == F.col("_ps")), "left")
    )
    # Discount and tax stay rates, as in the source, despite the _usd names.
    return j.select(
        F.col("_od").alias("calendar_order_key"),
        F.col("l_commitdate").alias("calendar_commit_key"),
        F.col("l_receiptdate").alias("calendar_receipt_key"),
        F.col("l_shipdate").alias("calendar_ship_key"),
        F.col("_ck").alias("customer_key"),
        F.col("l_partkey").alias("part_key"),
        F.col("l_suppkey").alias("supplier_key"),
        F.col("l_orderkey").alias("order_header_code"),
        F.col("l_linenumber").alias("order_line_code"),
        F.col("l_quantity").alias("order_quantity"),
        F.col("l_extendedprice").alias("order_extended_price_usd"),
        F.col("l_discount").alias("order_discount_usd"),
        F.col("l_tax").alias("order_tax_usd"),
        F.col("_cost").alias("part_supply_cost_usd"),
        lag_days("l_commitdate", "_od").alias("order_commit_lag_days"),
        lag_days("l_receiptdate", "_od").alias("order_receipt_lag_days"),
        lag_days("l_shipdate", "_od").alias("order_ship_lag_days"),
        *order_extra,
    )


def surrogate_ids(table: DataFrame, key: str) -> DataFrame:
    """``_key, _id`` for every key of a dimension's source table: the id a
    dimension built from it gives that key."""
    return table.select(F.col(key).alias("_key"), surrogate_key(key).alias("_id"))


def fact_order(
    lines: DataFrame,
    orders: DataFrame,
    offers: DataFrame,
    customer_ids: DataFrame,
    part_ids: DataFrame,
    supplier_ids: DataFrame,
) -> DataFrame:
    """Order-line fact over silver: every line, left-joined to its valid order
    and its offer, with the surrogate id each dimension gives its keys.

    The id lookups take ``_key, _id`` frames (see ``surrogate_ids``). The
    customer id rides on the orders before they meet the lines, so the lines,
    the largest table, are shuffled once less.
    """
    c = customer_ids.select(F.col("_key").alias("_cid_key"), F.col("_id").alias("customer_id"))
    orders_with_ids = orders.join(c, F.col("o_custkey") == F.col("_cid_key"), "left").drop("_cid_key")
    fact = _fact(lines, orders_with_ids, offers, "left", order_extra=("customer_id",))
    for ids, key, ident in ((part_ids, "part_key", "part_id"), (supplier_ids, "supplier_key", "supplier_id")):
        lookup = ids.select(F.col("_key").alias(f"_{key}"), F.col("_id").alias(ident))
        fact = fact.join(lookup, F.col(key) == F.col(f"_{key}"), "left").drop(f"_{key}")
    return fact.select(*FACT_COLUMNS, "customer_id", "part_id", "supplier_id")


def fact_order_batch(lines: DataFrame, orders: DataFrame, offers: DataFrame) -> DataFrame:
    """Order-line fact of the batch build: lines without an order are left out."""
    return _fact(lines, orders, offers, "inner").select(*FACT_COLUMNS)


# ---------------------------------------------- jobs over a source folder
def _stored(df: DataFrame, layer: str, name: str, cluster_by: tuple[str, ...]) -> DataFrame:
    """The model rebuilt as a table of a fresh lakehouse."""
    lake = Lakehouse(df.sparkSession, new_work_dir(df.sparkSession, "batch_lakehouse"))
    return lake.materialize(df, layer, name, cluster_by)


def orders_enriched_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current orders with their current customer's segment, nation and region."""
    t = SourceTables(spark, source_dir)
    built = orders_enriched(current(t, "order_feed", ["o_shippriority"]), current(t, "customer_feed", ["c_mktsegment"]),
                           t.read("nation_ref"), t.read("region_ref"))
    return _stored(built, "silver", "orders_enriched", ("o_orderdate",))


def dim_customer_batch_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batch customer dimension: current customers with defaulted geography, no ids, no rules."""
    t = SourceTables(spark, source_dir)
    built = dim_customer(current(t, "customer_feed", ["c_mktsegment"]), t.read("nation_ref"), t.read("region_ref"), with_id=False)
    return _stored(built, "gold", "dim_customer_batch", ("customer_key",))


def dim_part_batch_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batch part dimension: current parts, renamed, no ids, no rules."""
    built = dim_part(current(SourceTables(spark, source_dir), "part_feed"), with_id=False)
    return _stored(built, "gold", "dim_part_batch", ("part_key",))


def dim_supplier_batch_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batch supplier dimension: current suppliers with defaulted geography, no ids, no rules."""
    t = SourceTables(spark, source_dir)
    built = dim_supplier(current(t, "supplier_feed", ["s_phone"]), t.read("nation_ref"), t.read("region_ref"), with_id=False)
    return _stored(built, "gold", "dim_supplier_batch", ("supplier_key",))


def gold_tables(silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four gold tables from the silver tables (by silver name)."""
    customer = dim_customer(silver["customer"], silver["nation"], silver["region"])
    part = dim_part(silver["part"])
    supplier = dim_supplier(silver["supplier"], silver["nation"], silver["region"])
    fact = fact_order(
        silver["lineitem"], silver["orders"], silver["partsupp"],
        surrogate_ids(silver["customer"], "c_custkey"),
        surrogate_ids(silver["part"], "p_partkey"),
        surrogate_ids(silver["supplier"], "s_suppkey"),
    )
    return {"dim_customer": customer, "dim_part": part, "dim_supplier": supplier, "fact_order": fact}


# How each gold table is laid out when written.
GOLD_CLUSTER_BY = {
    "dim_customer": ("customer_key",),
    "dim_part": ("part_key",),
    "dim_supplier": ("supplier_key",),
    "fact_order": ("calendar_order_key", "customer_key"),
}


def _batch_fact(t: SourceTables) -> DataFrame:
    return fact_order_batch(current(t, "lineitem_feed", ["l_receiptdate"]), current(t, "order_feed", ["o_orderdate"]),
                            current(t, "partsupp_feed", ["ps_supplycost"]))


def fact_order_batch_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batch order-line fact: current lines with a matching order, left-joined to offers."""
    built = _batch_fact(SourceTables(spark, source_dir))
    return _stored(built, "gold", "fact_order_batch", ("calendar_order_key", "customer_key"))


def profit(fact: DataFrame, customers: DataFrame, parts: DataFrame) -> DataFrame:
    """Net revenue, supply cost and profit per order year, customer region and
    part brand, from the batch fact and dimensions.

    Lines without a supply cost count towards revenue but neither towards cost
    nor profit; ``uncosted_lines`` says how many there are. A missing dimension
    row gives NULL.
    """
    net = net_amount("order_extended_price_usd", "order_discount_usd")
    cost = F.col("part_supply_cost_usd") * F.col("order_quantity")
    lines = fact.select(F.year("calendar_order_key").alias("order_year"), "customer_key", "part_key",
                        net.alias("net"), cost.alias("cost"), F.when(cost.isNotNull(), net).alias("costed_net"))
    sums = (
        lines.join(parts.select("part_key", "part_brand"), "part_key", "left")
        .join(customers.select("customer_key", "customer_region"), "customer_key", "left")
        .groupBy("order_year", "customer_region", "part_brand")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.sum("net").cast("decimal(38,4)").alias("net_revenue"),
            F.count_if(F.col("cost").isNull()).alias("uncosted_lines"),
            F.sum("cost").cast("decimal(38,4)").alias("supply_cost"),
            F.sum("costed_net").alias("_costed_net"),
        )
    )
    return sums.withColumn("profit", (F.col("_costed_net") - F.col("supply_cost")).cast("decimal(38,4)")).drop("_costed_net")


def profit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profit per order year, customer region and part brand over current lines."""
    t = SourceTables(spark, source_dir)
    customers = dim_customer(current(t, "customer_feed", ["c_mktsegment"]), t.read("nation_ref"), t.read("region_ref"), with_id=False)
    return profit(_batch_fact(t), customers, dim_part(current(t, "part_feed"), with_id=False))


def lag_profile(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per ship mode, how long lines take from order to shipping, committed
    date and receipt: the three day lags of the order-line fact, one row each.

    Lags are NULL without an order or a date and then count only as lines.
    """
    dates = {"ship": "l_shipdate", "commit": "l_commitdate", "receipt": "l_receiptdate"}
    ordered = orders.select(F.col("o_orderkey").alias("_ok"), F.col("o_orderdate").cast("date").alias("_od"))
    lags = F.array(*[F.struct(F.lit(lag).alias("lag"), lag_days(c, "_od").alias("days")) for lag, c in dates.items()])
    return (
        lines.join(ordered, F.col("l_orderkey") == F.col("_ok"), "left")
        .select(F.col("l_shipmode").alias("ship_mode"), F.inline(lags))
        .groupBy("ship_mode", "lag")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count("days").alias("measured_lines"),
            F.min("days").alias("min_days"),
            F.max("days").alias("max_days"),
            F.avg("days").alias("mean_days"),
            F.count_if(F.col("days") < 0).alias("negative_lines"),
        )
    )


def lag_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day lags per ship mode over current lines and valid orders."""
    t = SourceTables(spark, source_dir)
    return lag_profile(current(t, "lineitem_feed", ["l_shipmode"]), valid_current_orders(t))
